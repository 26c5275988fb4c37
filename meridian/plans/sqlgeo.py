"""Text of the great-circle distance in DuckDB SQL, for the SQL statements of expected results."""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """2 * 6371 * atan2(sqrt(h), sqrt(max(1 - h, 0))) over the four column names."""
    h = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    return f"(2 * 6371 * atan2(sqrt({h}), sqrt(greatest(1 - {h}, 0))))"
