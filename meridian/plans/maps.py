"""Map jobs: positions for all places, and hotel prices per map tile.

Each function takes a session and the folder holding the tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import positions
from meridian.operators.quality import latest_rows
from meridian.plans.hierarchy import PLACE_PREFIX_SQL
from meridian.sources.tables import read_table

PLACE_COORDINATE_REPAIR_SQL = f"""
WITH {PLACE_PREFIX_SQL},
closure AS (SELECT DISTINCT place_id, unnest(p) AS parent_place_id FROM prefixes),
latest AS (SELECT * FROM place QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY updated_at DESC) = 1),
own AS (SELECT place_id, latitude, longitude, 'own' AS source FROM latest
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)),
sums AS (SELECT parent_place_id AS place_id, sum(cos(radians(latitude)) * cos(radians(longitude))) AS x,
                sum(cos(radians(latitude)) * sin(radians(longitude))) AS y, sum(sin(radians(latitude))) AS z
         FROM closure JOIN own USING (place_id) GROUP BY 1),
placed AS (SELECT * FROM own UNION ALL
           SELECT place_id, degrees(atan2(z, sqrt(x * x + y * y))), degrees(atan2(y, x)), 'below'
           FROM sums SEMI JOIN latest USING (place_id) ANTI JOIN own USING (place_id)),
depths AS (SELECT place_id, count(*) AS depth FROM closure GROUP BY 1),
above AS (SELECT c.place_id, p.latitude, p.longitude, 'above' AS source
          FROM closure c JOIN placed p ON p.place_id = c.parent_place_id LEFT JOIN depths d ON d.place_id = p.place_id
          WHERE c.place_id NOT IN (SELECT place_id FROM placed)
          QUALIFY row_number() OVER (PARTITION BY c.place_id ORDER BY coalesce(d.depth, 0) DESC, p.place_id) = 1)
SELECT l.place_id, f.latitude, f.longitude, f.source
FROM latest l LEFT JOIN (SELECT * FROM placed UNION ALL SELECT * FROM above) f USING (place_id)"""

HOTEL_PRICE_MAP_SQL = f"""
WITH positions AS ({PLACE_COORDINATE_REPAIR_SQL}),
current_hotel AS (SELECT * FROM hotel QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY updated_at DESC) = 1),
located AS (SELECT h.nightly_price, radians(p.latitude) AS phi,
                   CASE WHEN p.longitude = 180 THEN -180 ELSE p.longitude END AS lon
            FROM current_hotel h JOIN positions p USING (place_id)
            WHERE h.nightly_price > 0 AND abs(p.latitude) <= 85.0511)
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor(pow(2, z) * (lon + 180) / 360) AS BIGINT) AS tile_x,
       CAST(floor(pow(2, z) * (1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2) AS BIGINT) AS tile_y,
       count(*) AS n_hotels, median(nightly_price) AS median_price
FROM located, range(15) AS zooms(z) GROUP BY 1, 2, 3"""


def place_coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """A position for every place, from its own row, the places below it or the ones above."""
    return positions.place_positions(read_table(spark, data_dir, "place"))


def hotel_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of hotels and median price in every map tile of zoom 0 to 14."""
    hotel = read_table(spark, data_dir, "hotel").select("hotel_id", "place_id", "nightly_price", "updated_at")
    return positions.tile_prices(latest_rows(hotel, "hotel_id"), place_coordinate_repair(spark, data_dir))
