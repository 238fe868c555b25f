import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lobbylens.llm import packing, queries


def test_every_token_once_and_no_padding():
    rng = random.Random(4)
    for capacity in (1, 8, 64, 1024):
        for count in (0, 1, 2, 5, 60, 300):
            lengths = [rng.choice([1, 2, rng.randint(1, 40), rng.randint(1, 3000)]) for _ in range(count)]
            sequences = packing.pack(lengths, capacity)
            pieces = defaultdict(list)
            for sequence in sequences:
                size = sum(x[2] for x in sequence)
                assert size == capacity or (size < capacity and size & (size - 1) == 0)
                for doc, start, length in sequence:
                    pieces[doc].append((start, length))
            assert sorted(pieces) == list(range(count))
            for doc, found in pieces.items():
                at = 0
                for start, length in sorted(found):
                    assert start == at and length > 0
                    at += length
                assert at == lengths[doc]


def test_differencing_gives_near_equal_groups():
    rng = random.Random(5)
    sizes = [rng.randint(1, 1023) for _ in range(400)]
    groups = packing.near_equal(sizes, 180)
    assert sorted(i for g in groups for i in g) == list(range(400))
    sums = [sum(sizes[i] for i in g) for g in groups]
    assert max(sums) - min(sums) < 0.2 * sum(sizes) / 180
    assert packing.near_equal([], 3) == [[], [], []]


def test_documents(docs, rows, none):
    path = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack_documents(docs, path, 0, capacity=256).collect()
    found, sequences = defaultdict(dict), defaultdict(dict)
    for r in packed:
        assert len(r["ids"]) == 4 * r["length"]
        found[r["doc_id"]][r["start"]] = r
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
    assert len(packed) == sum(map(len, found.values()))
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(bytes(r["ids"]) for _, r in sorted(found[doc_id].items())) == ids.tobytes()
        assert {r["doc_tokens"] for r in found[doc_id].values()} == {len(ids)}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces.items()):
            assert offset == at
            at += length
        assert at in {1 << i for i in range(9)}
    assert packing.pack_documents(none, path, 0).collect() == []


def test_repeated_and_missing_ids(spark):
    given = spark.createDataFrame([(1, "a b", 5), (1, "a b", 6), (None, None, 7)], "doc_id long, text string, length long")
    packed = packing.pack_documents(given.coalesce(1), queries.tokenizer_path(queries.PACKING_TOKENIZER), 0).collect()
    assert sum(r["length"] for r in packed) == 7
    assert sum(r["length"] for r in packed if r["doc_id"] is None) == 1
