import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    shortest_pack_first,
)
from tallymill.llm.queries import default_tokenizer, packing_layout
from tallymill.llm.tokens import TOKEN_DTYPE, Encoder
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    random_text,
    add_colliding_columns,
)
from tests.support import run_sql, get_test_data_dir, to_sorted_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_contiguous_sequences(chunks, capacity):
    assert sorted(set(chunks.sequence_id)) == list(range(chunks.sequence_id.nunique()))
    for _, sequence in chunks.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= capacity


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_packing_patterns_preserve_length_histogram(histogram):
    patterns = shortest_pack_first(histogram, 64)
    packed_counts = Counter()
    for pattern in patterns:
        assert sum(pattern.lengths) == pattern.used <= 64 and pattern.packs > 0
        for length in pattern.lengths:
            packed_counts[length] += pattern.packs
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_assigns_chunk_to_pack_with_most_remaining_capacity():
    assert {
        pattern.lengths for pattern in shortest_pack_first({8: 1, 6: 1, 2: 1}, 10)
    } == {(8,), (6, 2)}


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(vocabulary):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.path.dirname(default_tokenizer()), vocabulary)
    )
    texts = [text or "" for _, text, _ in edge_case_documents()] + [
        "it's  é ́ ΟΔΟΣ 12",
        " ",
        "x" * 3_000,
    ]
    encoder = Encoder(tokenizer)
    for _ in range(2):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_edge_case_documents_round_trip_through_packing(
    table, large_scale_paths, ids_of
):
    rows = edge_case_documents() + [
        (doc_id, random_text(doc_id, doc_id % 40), "web") for doc_id in range(120)
    ]
    packed_df = pack_documents(
        add_colliding_columns(table(rows, DOCUMENT_SCHEMA)),
        default_tokenizer(),
        capacity=100,
    )
    chunks = packed_df.toPandas()
    assert_contiguous_sequences(chunks, 100)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100).collect()
    }
    for sequence in sequences.values():
        is_power_of_two = sequence.n_tokens.bit_count() == 1
        assert len(sequence.ids) == TOKEN_DTYPE.itemsize * (
            sequence.n_tokens if is_power_of_two else 100
        )
    actual = Counter(
        (
            row.doc_id,
            row.start,
            *np.frombuffer(sequences[row.sequence_id].ids, TOKEN_DTYPE)[row.offset :][
                : row.length
            ],
        )
        for row in packed_df.collect()
    )
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text, _ in rows]
    assert actual == Counter(
        (doc_id, start, *token_ids[start : start + 100])
        for doc_id, token_ids in tokenized_docs
        for start in range(0, len(token_ids), 100)
    )


def test_packing_layout_is_independent_of_partitioning(spark):
    chunks_df = spark.range(500).selectExpr(
        "id", "1 + id % 7 AS length", "'old' AS offset"
    )
    assert to_sorted_tuples(pack_pieces(chunks_df.coalesce(1), 16)) == to_sorted_tuples(
        pack_pieces(chunks_df.repartition(5), 16)
    )


def test_packing_handles_empty_input_and_rejects_invalid_chunk_lengths(table):
    assert pack_documents(table([], DOCUMENT_SCHEMA), default_tokenizer()).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table([(17,), (None,), (16,)], "length long"), 16)


def test_packing_layout_has_valid_checksums_and_low_padding(spark, ids_of):
    chunks = packing_layout(spark, get_test_data_dir("sf0.01")).toPandas()
    texts = to_sorted_tuples(
        run_sql("SELECT doc_id, text FROM documents", get_test_data_dir("sf0.01"))
    )
    tokens_by_doc = {
        doc_id: np.array(ids_of(text), TOKEN_DTYPE) for doc_id, text in texts
    }
    assert_contiguous_sequences(chunks, 4096)
    assert chunks.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for chunk in chunks.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
    assert chunks.length.sum() > 0.98 * 4096 * chunks.sequence_id.nunique()
