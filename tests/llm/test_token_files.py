import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from lobbylens.llm import encoding, queries, token_files


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_round_trip(docs, rows, space, name, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    manifest = token_files.write_token_files(docs, path, space, 1, by_word)
    got = {r[0]: tuple(r[1:]) for r in token_files.read_token_files(manifest).collect()}
    tokenizer, start, want, ids = Tokenizer.from_file(path), 0, {}, {}
    for doc_id, text, *_ in sorted(rows):
        ids[doc_id] = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want[doc_id] = (start, len(ids[doc_id]), zlib.crc32(ids[doc_id].tobytes()))
        start += len(ids[doc_id])
    assert got == want
    stream = b""
    for shard in sorted(manifest.collect()):
        file = token_files.TokenFile(shard["path"])
        assert (file.document(int(file.doc_ids[-1])) == ids[file.doc_ids[-1]]).all()
        with pytest.raises(KeyError):
            file.document(-5)
        with open(shard["path"].removeprefix("file:"), "rb") as data:
            stream += zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert stream == b"".join(ids[k].tobytes() for k in sorted(ids))


def test_word_cache_agrees_on_odd_text(monkeypatch):
    texts = ["Don't  STOP now\tI’m <|endoftext|> x<|endoftext|>y", "é ́e ΣΣ a\x1cb", "12,5 km!!\r\n\n...", ""]
    rng = random.Random(7)
    marks = [" ", "  ", "\n", "\t", "a", "Bc", "\u00c9", "\u00df", "\u0130", "\u013f", "e\u0301", "\u0301", "1", ".", ",", "!?", "'s", "'",
             "<|endoftext|>", "\xa0", "\x85", "\u3000", "\u00bd", "\u65e5\u672c"]
    texts += ["".join(rng.choice(marks) for _ in range(rng.randrange(12))) for _ in range(20_000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        whole = encoding.Encoder(queries.tokenizer_path(name))(texts)
        for words, longest in ((3, 48), (1000, 48), (1000, 2)):
            monkeypatch.setattr(encoding, "KEPT_WORDS", words)
            monkeypatch.setattr(encoding, "LONGEST_KEPT", longest)
            by_word = encoding.Encoder(queries.tokenizer_path(name), by_word=True)
            assert by_word(texts) == whole == by_word(texts)


def test_words_are_cut_alike_in_all_scripts():
    rng = random.Random(8)
    marks = [" ", "  ", "\n", "a", "\u00d7", "\u00f7", "\u00ff", "\u0416", "\u201c", "\u2013", "\u1ebf", "\u1000", "\uac00", "\U0001f600",
             "\u00ab", "\u2003", "\u1680", "\u2028", "\u205f", "\x1f", "\x7f", "\u0338", ".", ";"]
    texts = ["".join(rng.choice(marks) for _ in range(rng.randrange(9))) for _ in range(20_000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = queries.tokenizer_path(name)
        assert encoding.Encoder(path, by_word=True)(texts) == encoding.Encoder(path)(texts)


def test_a_word_is_looked_up_once_however_often_it_occurs():
    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

        def get(self, word, default=None):
            self.lookups += 1
            return super().get(word, default)

    encode = encoding.Encoder(queries.tokenizer_path(), by_word=True)
    encode._words = Counted()
    texts = ["river stone" + " stone" * 1000] * 3
    assert encode(texts) == encoding.Encoder(queries.tokenizer_path())(texts)
    assert encode._words.lookups <= 4


def test_runs_hold_all_texts_and_are_bounded():
    texts = ["", "ab", "c", "", "longer", "d", ""]
    assert [texts[x] for x in encoding.runs_of(texts, 3)] == [["", "ab", "c", ""], ["longer"], ["d", ""]]
    assert list(encoding.runs_of([])) == []


def test_text_without_blanks_is_not_kept():
    encode = encoding.Encoder(queries.tokenizer_path(), by_word=True)
    encode(["word " + "longline" * 50_000 + str(i) for i in range(3)])
    assert set(encode._words) == {"word"}


def test_without_rows(none, space):
    manifest = token_files.write_token_files(none, queries.tokenizer_path(), space, 1)
    assert token_files.read_token_files(manifest).collect() == []
