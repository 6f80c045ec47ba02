"""Tests for the predefined corpus queries and pipeline on sample, synthetic and empty tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import make_documents, random_text, with_conflicting_columns
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_quality import reference_metrics
from tests.llm.test_simhash import plain_fingerprint
from tillstream.llm import queries
from tillstream.llm.bpe import read_ranks
from tillstream.llm.documents import resolve_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def sample_texts(sample):
    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="module")
def empty_tables(sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "pages", "labels", "conversations"):
        pq.write_table(
            pq.read_table(f"{sample}/{name}.parquet")[:0], data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_removals, queries.SUBSTRING_REMOVALS_SQL),
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
    ],
    ids=["substrings", "exact"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = pa.table(conn.sql(statement).arrow())
    result = query(spark, sample)
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_sorted_rows(expected))


def test_token_digests_match_reference(spark, sample, sample_texts):
    encode = make_reference_encoder(
        read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    )

    def summarize_encoding(text):
        token_ids = encode(text)
        parts = (",".join(map(str, token_ids)), text)
        return len(token_ids), *(
            hashlib.sha256(part.encode()).hexdigest() for part in parts
        )

    expected = [
        (doc_id, *summarize_encoding(text)) for doc_id, text in sample_texts.items()
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample), expected)


def test_hex_fingerprints_match_reference(spark, sample, sample_texts):
    expected = [
        (doc_id, f"{plain_fingerprint(text):016x}")
        for doc_id, text in sample_texts.items()
    ]
    assert_rows_equal(
        queries.simhash_groups(spark, sample).drop("component_id"), expected
    )


def test_quality_metrics_match_reference(spark, sample, sample_texts):
    result = queries.quality_verdicts(spark, sample)
    expected = [
        (doc_id, *reference_metrics(text)) for doc_id, text in sample_texts.items()
    ]
    assert_rows_equal(result.select(result.columns[:7]), expected)


def test_pages_inherit_document_labels(spark, sample):
    purities = {row.purity for row in queries.url_verdicts(spark, sample).collect()}
    assert len(purities) > 1 and 0 < min(purities) < max(purities) < 1


@pytest.mark.parametrize(
    "query",
    [
        queries.fuzzy_line_removals,
        queries.url_verdicts,
        queries.bpe_round_trip,
        queries.substring_removals,
        queries.reply_threads,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.surrogate_texts,
        queries.fuzzy_line_removals,
        queries.bpe_round_trip,
        queries.substring_removals,
        queries.quality_verdicts,
        queries.exact_duplicate_groups,
    ],
)
def test_preserves_rows_with_null_or_empty_text(spark, tmp_path, query):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0)]
    make_documents(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(row.doc_id for row in query(spark, str(tmp_path)).collect()) == [1, 2]


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The email address is synthetic.
    email = "kim@example.org"
    long_text = random_text(2, 20_000)
    texts = {
        **{
            doc_id: f"{random_text(doc_id, 60)}\nAll rights reserved"
            for doc_id in range(10, 16)
        },
        1: None,
        2: "too short",
        3: "round and " * 40,
        4: random_text(10, 60),
        5: long_text,
        6: f"{long_text} more",
        7: f"{random_text(3, 60)} {email}",
        None: random_text(4, 60),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA), "kept"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).sort("start").collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokens_by_doc = {}
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    masked = decoded.pop(7)
    assert (
        masked.startswith(random_text(3, 60)) and "@" in masked and email not in masked
    )
    assert decoded == {
        5: long_text,
        None: texts[None],
        **{n: random_text(n, 60) for n in range(10, 16)},
    }


def test_stages_before_packing_return_documents_schema(spark):
    rows = [(1, random_text(1, 60), "en", "a", 359), (2, None, None, None, None)]
    docs = make_documents(spark, rows, DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, with_conflicting_columns(docs), "").dtypes == docs.dtypes
