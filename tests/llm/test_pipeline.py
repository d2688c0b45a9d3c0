import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwork.llm.tables import read_table
from shelfwork.llm.tokenizing import read_tokenizer
from shelfwork.operators.frames import create_literal_df, materialize_as_parquet
from tests.comparing import collect_sorted
from tests.llm.corpus import mutate_text, generate_text, words

SCHEMAS = {
    "documents": "doc_id long, text string, score string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(**tables) -> str:
        for name, schema in SCHEMAS.items():
            df = create_literal_df(spark, tables.get(name, []), schema)
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_consumes_previous_stage_output(spark, write_corpus):
    texts = {n: generate_text(n, 120) for n in range(40)}
    # The low-quality texts and the password are synthetic.
    texts |= {n: "!! ".join(words(n, 80)).upper() for n in range(40, 60)}
    texts |= {
        60: mutate_text(texts[1], 1, 1),
        61: f"{generate_text(61, 120)} password=hunter2hunter2",
    }
    data_dir = write_corpus(
        documents=[(n, text, None, len(text)) for n, text in texts.items()],
        labels=[(n, int(n < 40)) for n in range(60)],
        benchmark=[(1, generate_text(0, 30))],
    )
    documents_df = read_table(spark, data_dir, "documents")
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = documents_df
        documents_df = materialize_as_parquet(stage(spark, documents_df, data_dir))
        assert documents_df.dtypes == input_df.dtypes
        row_counts.append(documents_df.count())
    assert row_counts == [42, 41, 40, 40]
    assert documents_df.filter("n_chars != length(text)").isEmpty()

    tokens_by_doc = {}
    pieces_df = corpus_pipeline.pack_sequences(spark, documents_df, data_dir)
    for doc_id, _, content in collect_sorted(pieces_df, "doc_id", "start", "token_ids"):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(content, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = {n: texts[n] for n in range(1, 40)} | {
        61: f"{generate_text(61, 120)} <SECRET>"
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize("doc_ids", [[], [1, None]])
def test_empty_tables_and_null_rows(spark, write_corpus, doc_ids):
    data_dir = write_corpus(
        documents=[(doc_id, None, None, None) for doc_id in doc_ids]
    )
    pieces_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted(pieces_df, "doc_id", "doc_tokens") == [
        (doc_id, 1) for doc_id in doc_ids
    ]
