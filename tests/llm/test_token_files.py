"""Token IDs round-trip through shard files, and Elias-Fano encoding is lossless and compact."""

import mmap
import random
from itertools import accumulate
from math import log2
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from stubline.llm.elias_fano import EliasFano, encode
from stubline.llm.queries import token_index
from stubline.llm.token_files import Shard, read_tokens, write_tokens
from stubline.llm.tokenizing import Encoder, read_vocabulary
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sample_rows, random_text

pytestmark = pytest.mark.parallel(
    settings={"spark.sql.adaptive.coalescePartitions.enabled": False}
)


def plain_ids(texts, vocabulary: str | None = None) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary or read_vocabulary())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "count, universe", [(0, 1), (1, 1), (700, 5), (513, 10**6), (300, 2**64)]
)
def test_elias_fano_decodes_every_value(count, universe):
    values = np.sort(np.random.default_rng(1).integers(0, universe, count, np.uint64))
    encoded = EliasFano(encode(values) + b"what follows")
    assert encoded.nbytes == len(encode(values))
    assert list(encoded) == encoded.values().tolist() == values.tolist()
    assert encoded.values(250, 520).tolist() == values[250:520].tolist()


def test_encoded_offsets_size_is_near_entropy_bound():
    offsets = np.random.default_rng(2).integers(1, 2000, 10_000).cumsum()
    assert (
        8 * len(encode(offsets)) / len(offsets) < log2(offsets[-1] / len(offsets)) + 2.2
    )
    with pytest.raises(ValueError, match="ascending"):
        encode(offsets[::-1])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(name):
    rng = random.Random(3)
    fragments = [*"    \n\n\t\r\x1c\x85\xa0 　'.,|<>é漢7\U0001f600", "s", "re", "The"]
    fragments += ["<|endoftext|>", "'ll"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    encoder = Encoder(read_vocabulary(name))
    for batch in (texts[:2500], texts[2500:], [""], []):
        ids, offsets = encoder.encode([text.encode() for text in batch])
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == plain_ids(batch, read_vocabulary(name))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_shards(spark, out, end_id):
    rows = [*EDGE_CASE_ROWS, *((i * 37 % 101, random_text(i, i)) for i in range(101))]
    write_tokens(
        make_corpus(spark, rows), out, read_vocabulary(), end_id=end_id, shard_ids=400
    )
    actual = read_tokens(spark, out).orderBy("start").collect()
    expected = zip(rows, plain_ids(text for _, text in rows))
    assert sorted((str(row.doc_id), row.ids) for row in actual) == sorted(
        (str(doc_id), [*ids, end_id]) for (doc_id, _), ids in expected
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*non_null_doc_ids, None, None]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert spark.read.parquet(f"{out}/manifest").count() > 20


def test_shard_can_be_memory_mapped(spark, out):
    write_tokens(make_corpus(spark, [(7, "Hello world")] * 3), out, read_vocabulary())
    (entry,) = spark.read.parquet(f"{out}/manifest").collect()
    with Path(out, "shards", entry.file).open("rb") as file:
        shard = Shard(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    assert (entry.start, entry.n_docs, entry.n_tokens) == (0, 3, 9)
    assert [ids.tolist() for ids in shard] == [[15496, 995, 2]] * 3
    assert shard.doc_ids().to_pylist() == [7, 7, 7]
    with pytest.raises(ValueError, match="not a token shard"):
        Shard(bytes(64))


def test_token_index_matches_reference_on_sample_documents(spark, sample):
    rows = sorted(sample_rows(sample, "documents", "doc_id", "text"))
    ids_per_doc = [
        np.array([*ids, 2], "<u4") for ids in plain_ids(text for _, text in rows)
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), crc32(ids))
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    assert sorted(map(tuple, token_index(spark, sample).collect())) == expected


def test_writes_empty_table_and_rejects_overwrite(spark, out):
    write_tokens(make_corpus(spark, []), out, read_vocabulary())
    assert read_tokens(spark, out).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_tokens(make_corpus(spark, []), out, read_vocabulary())
