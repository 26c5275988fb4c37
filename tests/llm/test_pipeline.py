"""The whole preparation, from the documents table to token ids."""

import corpus_pipeline
from meridian.llm import bpe
from meridian.llm.texts import read_corpus_table


def test_prepared_texts_are_distinct_and_whole_but_for_one_cut_per_source(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_corpus_table(spark, folder, "documents").collect()
    texts = {r.doc_id: r.text or "" for r in docs}
    rows = corpus_pipeline.run(spark, folder).collect()
    tokenizer = bpe.BpeTokenizer.from_file(bpe.vocabulary_path())
    kept = {r.doc_id for r in rows}
    assert 0.5 * len(texts) < len(kept) < len(texts)
    assert len({texts[i] for i in kept}) == len(kept)
    source = {r.doc_id: r.source for r in docs}
    whole = {i: tokenizer.encode(texts[i].encode()) for i in kept}
    cut = [r for r in rows if bytes(r.ids) != whole[r.doc_id]]
    assert len({source[r.doc_id] for r in cut}) == len(cut)
    assert all(0 < r.n_tokens < len(whole[r.doc_id]) // 4 for r in cut)
