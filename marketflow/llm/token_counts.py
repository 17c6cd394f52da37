"""Token counts with a shortcut for pre-tokens that are one token as a whole.

Before any document is read, every vocabulary string that can end a word is
encoded alone.  Those that give exactly one token are proven: a pre-token equal
to one of them counts as one, without any merging.  Only the remaining
distinct pre-tokens go through the vocabulary's merges.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from marketflow.llm.pair_merges import PairMerges
from marketflow.llm.pretokens import splitter
from marketflow.llm.tables import read_table, slices, text_of, vocabulary_bytes

#: Counted pre-tokens that a Python process keeps for later slices.
KEPT_WORDS = 500_000

# Scripts whose case and composition rules are the same in Python and in the
# library: Latin, Greek, Cyrillic, punctuation, symbols, Han and emoji.  Texts
# with any other character are normalised by the library.
_SETTLED = re.compile("[\u0000-\u02ff\u0370-\u0373\u0384-\u0482\u048a-\u052f\u2000-\u206f\u20a0-\u20bf"
                      "\u2190-\u23ff\u2500-\u27bf\u3000-\u3029\u4e00-\u9fff\U0001f300-\U0001f64f]*")


class WordCounter:
    """Counts the tokens of texts for a word-level BPE vocabulary with an
    end-of-word mark, lower-casing and ignored white space."""

    def __init__(self, content: str):
        config = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content)
        mark = config["model"]["end_of_word_suffix"]
        (split, *_) = [p for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.split = splitter(split["pattern"]["Regex"])
        special = [t["content"] for t in config["added_tokens"] if t["special"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        vocabulary = config["model"]["vocab"]
        letters = byte_letters()
        self.inner = np.array([vocabulary[letters[b]] for b in range(256)], dtype=np.int64)
        self.last = np.array([vocabulary[letters[b] + mark] for b in range(256)], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in config["model"]["merges"]]
        left, right, made = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]).T
        self.merges = PairMerges(left, right, made, np.arange(len(pairs)))
        self.whole = self._proven([t[:-len(mark)] for t in vocabulary if t.endswith(mark)], letters)
        self.counts: dict[str, int] = dict.fromkeys(self.whole, 1)

    def _proven(self, candidates: list[str], letters: list[str]) -> list[str]:
        """The vocabulary's words that merge into one token when they stand alone."""
        of_letter = {letter: b for b, letter in enumerate(letters)}
        words = []
        for c in candidates:
            try:
                words.append(bytes(of_letter[x] for x in c).decode("utf-8"))
            except (KeyError, UnicodeDecodeError):
                continue  # part of a character: no text has it as a word of its own
        words = [w for w in words if w]
        return [w for w, n in zip(words, self.merge(words)) if n == 1]

    def merge(self, words: list[str]) -> list[int]:
        """How many tokens the vocabulary's merges make of each word."""
        content = [w.encode("utf-8") for w in words]
        ends = np.cumsum(np.fromiter(map(len, content), dtype=np.int64, count=len(content)) + 1) - 1
        flat = np.frombuffer(b"\0".join(content) + b"\0", dtype=np.uint8)
        symbol = self.inner[flat]
        symbol[ends - 1] = self.last[flat[ends - 1]]
        symbol[ends] = -1
        return np.diff(np.cumsum(self.merges.replay(symbol, ends) >= 0)[ends], prepend=0).tolist()

    def _normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        if _SETTLED.fullmatch(text):
            # The library lower-cases letter by letter, without Greek's final form.
            return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.tokenizer.normalizer.normalize_str(text)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        split, totals, pieces = self.split, [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            totals.append(len(parts) - 1)  # each special string is one token
            pieces.append([w for part in parts for w in split(self._normal(part))])
        rest = {w for p in pieces for w in p if w not in self.counts}
        if len(self.counts) + len(rest) > KEPT_WORDS:
            self.counts = dict.fromkeys(self.whole, 1)
            rest = {w for p in pieces for w in p if w not in self.counts}
        if rest:
            self.counts.update(zip(rest, self.merge(list(rest))))
        return [n + sum(map(self.counts.__getitem__, p)) for n, p in zip(totals, pieces)]


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte:
    visible Latin-1 characters stand for themselves, the others follow from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


@functools.lru_cache(maxsize=2)
def load_counter(content: bytes) -> WordCounter:
    return WordCounter(content.decode("utf-8"))


def count_tokens(docs: DataFrame, vocabulary: bytes, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Count the tokens of every whole text of ``docs``.

    ``vocabulary`` is the content of a tokenizer's JSON file.  The result has the
    columns ``keep`` (default: all but the text) and ``n_tokens``.  Special
    strings inside a text count as one token each; none are added at its ends.

    A missing or empty text has no tokens.  Repeated rows are counted as often
    as they occur.  A column of ``keep`` named ``n_tokens`` is an error.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    if "n_tokens" in keep:
        raise ValueError("column name taken by the result: n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    result = docs.select(*keep).schema.add("n_tokens", "long")

    def run(batches):
        counter = load_counter(shared.value)
        for batch in batches:
            types = [batch.schema.field(c).type for c in keep]
            for rows in slices([batch], [*keep, "_text"], "_text"):
                *kept, texts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(kept, types)] + [pa.array(counter.count(texts), pa.int64())],
                    names=result.names)

    return docs.select(*keep, text_of(text).alias("_text")).mapInArrow(run, result)


def corpus_token_counts(spark: SparkSession, source_dir: str, vocabulary: str = "word_bpe_49k.json",
                        limit: int = 2048) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"), "text")
    return count_tokens(docs, vocabulary_bytes(vocabulary)).withColumn("over_limit", F.col("n_tokens") > limit)
