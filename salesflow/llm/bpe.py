"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Words are encoded along a trie. The encoding of a prefix is the encoding of
a shorter prefix plus one last token, so each trie node needs only its last
token, found once for all words below the node. Visiting sorted words in
order walks the trie depth-first: the stack holds the nodes of the current
path, and a word reuses the part it shares with the word before it.

A last token fits after the token before it when merging the two together
gives the same two tokens back. Those answers are kept per worker.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.batches import slices

#: Encoded runs of text that a worker keeps between batches before it starts afresh.
KEPT_RUNS = 400_000
#: Encoded words that it keeps besides, for new runs with known words; fewer, as most runs are one word.
KEPT_WORDS = 50_000
#: Token pairs whose fit a worker remembers.
KEPT_PAIRS = 2_000_000

_WORKER: dict[int, WordEncoder] = {}


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes words (UTF-8 bytes) with the merges of a vocabulary file's ``model`` part."""

    def __init__(self, model: dict):
        letters = {c: b for b, c in enumerate(byte_letters())}
        self.end = model["end_of_word_suffix"] or ""
        self.names = {i: name.encode() for name, i in model["vocab"].items()}
        self.merges = {}
        vocab = model["vocab"]
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        self.inner, self.final = {}, {}
        for name, i in vocab.items():
            ends = bool(self.end) and name.endswith(self.end) and name != self.end
            stem = name[: -len(self.end)] if ends else name
            if all(c in letters for c in stem):
                (self.final if ends else self.inner)[bytes(letters[c] for c in stem)] = i
        if not self.end:
            self.final = self.inner
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.parts = {new: (a, b, rank) for (a, b), (rank, new) in self.merges.items()}
        self.fits: dict[int, bool] = {}
        for table in (self.inner, self.final):  # tokens that merging never reaches take no part
            for key in [k for k, i in table.items() if i in self.parts and not self.fit(*self.parts[i][:2], below=self.parts[i][2])]:
                del table[key]

    def fit(self, a: int, b: int, below: int = 1 << 60) -> bool:
        """Whether merging, as far as merges ranked under ``below``, leaves the neighbours ``a`` and ``b`` apart.

        Take their merges back, latest first (of equals the right one, as merging starts from the
        left). The two tokens at the border must never have been a pair that was due before the
        merge just taken back.
        """
        while True:
            rank = self.merges.get((a, b), (1 << 60,))[0]
            if rank < below:
                return False
            left, right = self.parts.get(a), self.parts.get(b)
            if left and (not right or left[2] > right[2]):
                a, below = left[1], left[2]
            elif right:
                b, below = right[0], right[2] + 1
            else:
                return True

    def fits_after(self, a: int, b: int) -> bool:
        key = a << 32 | b
        if key not in self.fits:
            if len(self.fits) >= KEPT_PAIRS:
                self.fits.clear()
            self.fits[key] = self.fit(a, b)
        return self.fits[key]

    def last_token(self, word: bytes, at: int, path: list[tuple[int, int]], table: dict[bytes, int]) -> tuple[int, int]:
        """The last token of ``word[:at]`` and its length; ``path`` has those of all shorter prefixes."""
        grown = path[at - 1][1] + 1  # mostly a letter lengthens the last token or starts one
        for size in (grown, 1, *range(2, min(at, self.longest) + 1)):
            token = table.get(word[at - size : at])
            if token is not None and (size == at or self.fits_after(path[at - size][0], token)):
                return token, size
        raise ValueError(f"no encoding of {word[:at]!r}")

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Packed ids of distinct words, by one depth-first walk over their trie."""
        known, path, before = {}, [(-1, 0)], b""
        for word in sorted(words):
            del path[len(commonprefix((before, word))) + 1 :]
            while len(path) < len(word):
                path.append(self.last_token(word, len(path), path, self.inner))
            tokens = [self.last_token(word, len(word), path, self.final)]
            at = len(word) - tokens[0][1]
            while at:
                tokens.append(path[at])
                at -= path[at][1]
            known[word] = np.array([token for token, _ in reversed(tokens)], "<u4").tobytes()
            before = word
        return known

    def decode(self, packed: bytes) -> bytes:
        """Token names joined by spaces, as a vocabulary without a decoder reads."""
        return b" ".join(map(self.names.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class TextEncoder:
    """Cuts texts into words as the vocabulary file says, and encodes them."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        self.encoder = WordEncoder(parts["model"])
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # \s of the file's regex dialect is Unicode white space only
        self.words = regex.compile(split.replace(r"[^\s", r"[^\p{White_Space}")).findall
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # white space as Python sees it has four separators more
        self.separators, self.runs = regex.compile("[\x1c-\x1f]").search, regex.compile(r"\P{White_Space}+").findall
        self.encoder.names |= {i: content.encode() for content, i in self.special.items()}
        self.ids: dict[str, bytes] = {}
        self.words_known: dict[bytes, bytes] = {}

    def cut(self, text: str) -> list[str]:
        """Runs without white space, in order; an added token's own string is a run by itself."""
        if any(mark in text for mark in self.special):
            return [x for k, part in enumerate(self.marks.split(text)) for x in ([part] if k % 2 else self.cut_plain(part))]
        return self.cut_plain(text)

    def cut_plain(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # letter by letter: no final sigma
        return self.runs(text) if self.separators(text) else text.split()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Packed ids and decoded UTF-8 text of each text."""
        cut = [self.cut(text) for text in texts]
        if len(self.ids) > KEPT_RUNS:
            self.ids = {}
        new = {run: [w.encode() for w in self.words(run)] for run in set().union(*cut) if run not in self.ids and run not in self.special}
        if len(self.words_known) > KEPT_WORDS:
            self.words_known = {}
        known = self.words_known
        known |= self.encoder.learn({w for words in new.values() for w in words if w not in known})
        for run, words in new.items():
            self.ids[run] = b"".join([known[w] for w in words])
        for content, i in self.special.items():
            self.ids[content] = np.array([i], "<u4").tobytes()
        ids = [b"".join(map(self.ids.__getitem__, runs)) for runs in cut]
        return ids, [self.encoder.decode(packed) for packed in ids]


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``decoded`` to each row.

    ``tokenizer_file`` is a byte-level BPE vocabulary with word ends, read
    where the job starts. Whole texts are encoded; a null or empty text gives
    empty ids and an empty decoded text. All other columns stay, repeated rows
    too; columns already called ``token_ids`` or ``decoded`` are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(spec)
        if key not in _WORKER:
            _WORKER.clear()
            _WORKER[key] = TextEncoder(spec)
        for batch in slices(batches, "__bytes"):
            ids, decoded = _WORKER[key].encode([(x or b"").decode("utf-8", "replace") for x in batch["__bytes"].to_pylist()])
            kept = batch.drop_columns(["__bytes"])
            arrays = [*kept.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, [*kept.schema.names, "token_ids", "decoded"])

    docs = docs.drop("token_ids", "decoded")
    schema = docs.withColumns({"token_ids": F.lit(b""), "decoded": F.lit("")}).schema
    return docs.withColumn("__bytes", F.col(text).cast("binary")).mapInArrow(encode, schema)
