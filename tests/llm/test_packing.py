from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm.documents import resolve_tokenizer_path
from tillstream.llm.packing import assemble_sequences, pack_documents

END, PAD = 1, 7


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def test_pieces_reconstruct_documents_and_fill_sequences(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    combined = [
        f"{left or ''}{right or ''}"
        for left in EDGE_CASE_TEXTS
        for right in EDGE_CASE_TEXTS
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *combined,
        *(random_text(seed, 40) for seed in range(30)),
        random_text(1, 20_000),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "ids", "offset"
    )
    pieces = (
        pack_documents(docs, vocabulary, END, 64)
        .sort("sequence_id", "offset")
        .collect()
    )

    tokens_by_doc = defaultdict(list)
    global_offset = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 64)
        assert (piece.start, piece.length) == (
            len(tokens_by_doc[piece.doc_id]),
            len(unpack_token_ids(piece)),
        )
        assert 0 < piece.length <= 64 - piece.offset
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece)
        global_offset += piece.length
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, END] for doc_id, encoding in enumerate(encodings)
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)


@pytest.mark.parametrize(
    ("rows", "last"), [(11, [END] * 3 + [PAD] * 5), (12, [END] * 4)]
)
def test_pads_last_sequence_only_when_length_is_not_power_of_two(
    spark, vocabulary, rows, last
):
    docs = make_documents(spark, [(None, None), *[(5, "")] * (rows - 1)])
    pieces = pack_documents(docs, vocabulary, END, 8)
    sequences = assemble_sequences(pieces, PAD, 8).sort("sequence_id").collect()
    assert [unpack_token_ids(row) for row in sequences] == [[END] * 8, last]
    assert [piece.offset for piece in sequences[0].boundaries] == list(range(8))


def test_rejects_tokenizer_that_does_not_support_splitting_at_spaces(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            make_documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), END
        )
