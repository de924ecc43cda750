"""Token ids, token files and packed sequences against plain encoding of whole texts."""

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tavola.llm.bin_completion import lower_bound, pack
from tavola.llm.packing import packed_pieces, packed_sequences, place_pieces, write_pieces
from tavola.llm.token_files import crc32_of_ids, read_token_files, with_starts, write_token_files
from tavola.llm.tokenizing import default_tokenizer, encoder

ODD_TEXTS = ["", None, "a", "don't 'tis it's", "  two  spaces \n\n\tand\r\ntabs ", "naïve Straße ñandú übe ½ ² x²y",
             "<|endoftext|> is text", "日本語 текст  x\x1cy", "word.\nNext,word;x9y_z", "ab " * 5000]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4")


@settings(max_examples=300, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(text=st.text(alphabet=st.one_of(st.sampled_from(" \n\t'.,tsdmé9ÄжK_\u3000\x85"), st.characters(codec="utf-8"))))
def test_pieces_give_the_ids_of_the_whole_text(plain, text):
    assert np.frombuffer(encoder(default_tokenizer())(text), dtype=np.uint32).tolist() == plain(text).tolist()


def documents(spark, texts, ids=None):
    ids = range(len(texts), 0, -1) if ids is None else ids
    return spark.createDataFrame([(i, text, "extra") for i, text in zip(ids, texts)],
                                 "doc_id long, text string, token_ids string")


def test_token_files_round_trip(spark, tmp_path, plain):
    path = str(tmp_path / "files")
    write_token_files(documents(spark, ODD_TEXTS), path, default_tokenizer())
    written = read_token_files(spark, path)
    rows = with_starts(crc32_of_ids(written), written).orderBy("doc_id").collect()
    texts = dict(zip(range(len(ODD_TEXTS), 0, -1), ODD_TEXTS))
    start = 0
    for row in rows:
        ids = np.append(plain(texts[row.doc_id]), np.uint32(0)).astype("<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(rows) == len(ODD_TEXTS)


def test_token_files_take_repeats_nulls_and_no_rows(spark, tmp_path):
    rows = documents(spark, ["x", "x", "y y", None], [1, 1, None, None])
    write_token_files(rows, str(tmp_path / "some"), default_tokenizer())
    written = read_token_files(spark, str(tmp_path / "some"))
    starts = sorted((r.start, r.n_tokens) for r in with_starts(written, written).collect())
    assert sum(n for _, n in starts) == 8
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))
    write_token_files(rows.limit(0), str(tmp_path / "none"), default_tokenizer())
    written = read_token_files(spark, str(tmp_path / "none"))
    assert with_starts(written, written).count() == 0


def test_token_files_have_the_chosen_encodings_and_page_index(spark, tmp_path):
    path = str(tmp_path / "files")
    write_token_files(documents(spark, ["a b c a b c"] * 3000), path, default_tokenizer())
    part = next(name for name in os.listdir(path) if name.endswith(".parquet"))
    group = pq.ParquetFile(os.path.join(path, part)).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert "RLE_DICTIONARY" in columns["token_ids.list.element"].encodings
    assert all(column.has_offset_index for column in columns.values())


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 24), max_size=12))
def test_packing_is_complete_and_near_the_least_number_of_bins(sizes):
    counts = np.bincount(sizes, minlength=25)
    fillings = pack(counts, 24)
    used = np.zeros(25, dtype=int)
    for items, bins in fillings:
        assert sum(items) <= 24
        for size in items:
            used[size] += bins
    assert used.tolist() == counts.tolist()

    def fewest(left, rooms):
        """Brute force: the next item goes to any bin with room or to a new one."""
        if not left:
            return len(rooms)
        best = fewest(left[1:], (*rooms, 24 - left[0]))
        for i, room in enumerate(rooms):
            if room >= left[0] and room not in rooms[:i] and best > len(rooms):
                best = min(best, fewest(left[1:], (*rooms[:i], room - left[0], *rooms[i + 1:])))
        return best

    bins = sum(filling.bins for filling in fillings)
    assert bins >= lower_bound(counts, 24)
    if len(sizes) <= 8:
        assert bins == fewest(sorted(sizes, reverse=True), ())


def test_packed_pieces_rebuild_every_text(spark, tmp_path, plain):
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    path = str(tmp_path / "pieces")
    write_pieces(documents(spark, texts).repartition(3), path, default_tokenizer(), capacity=64)
    pieces = spark.read.parquet(path)
    placed = place_pieces(pieces, pieces, capacity=64)
    rows = placed.orderBy("doc_id", "piece").collect()
    sequences = {row.sequence_id: row.token_ids for row in packed_sequences(placed).collect()}
    assert sum(map(len, sequences.values())) == sum(row.length for row in rows)
    assert max(map(len, sequences.values())) <= 64
    for doc_id, text in zip(range(len(texts), 0, -1), texts):
        own = [row for row in rows if row.doc_id == doc_id]
        ids = [i for row in own for i in sequences[row.sequence_id][row.offset:row.offset + row.length]]
        assert ids == [*plain(text).tolist(), 2]
        assert all(row.length == 64 for row in own[1:])
        assert own[0].length < 64 or len(ids) % 64 == 0


def test_packing_an_empty_table(spark):
    assert packed_pieces(documents(spark, ["x"]).limit(0)).count() == 0
