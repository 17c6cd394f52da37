"""Spelling variants of words, found with k-d trees over letter counts.

Two words that differ by one letter have almost the same letter counts: a
replaced letter changes two counts by one, an inserted one changes a single
count.  So the vectors of near words lie within a distance of two.  A k-d tree
over the vectors of one length is searched with the words of the same and of the
next length; boxes that are too far away are skipped, and the letters of what is
left are compared in order.

Trees are spread over the cluster by halves of words.  One edit leaves the first
or the second half of a word as it is, so near words meet in the tree of at least
one half.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketflow.llm.tables import read_table, text_of
from marketflow.operators.iterative import cut_lineage

#: Letters in the words of one tree, about.
LETTERS = 300_000
#: Words in a leaf, which are compared letter by letter.
LEAF = 64
#: How far the letter counts of near words can be apart.
REACH = 2

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Each Latin-1 letter's place in a count vector.
_PLACE = np.zeros(256, np.int64)
_PLACE[ord("a"):ord("z") + 1] = np.arange(26)
_PLACE[0xC0:] = np.arange(26, 90)


def letter_runs(text: Column) -> Column:
    """All longest runs of Latin letters of a text, with A-Z as a-z; accented capitals stay."""
    return F.regexp_extract_all(F.translate(text, _CAPITALS, _SMALL), F.lit("([a-zÀ-ÿ]+)"))


def count_words(words: DataFrame, word: str = "word", *, letters: int = 6, least: int = 5) -> DataFrame:
    """``word`` and its number of rows ``n``, for words of ``letters`` or more with ``least`` or more rows."""
    return words.select(F.col(word).alias("word")).where(F.char_length("word") >= letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _one_apart(short: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For words as rows of letters, whether each of ``short`` becomes each of
    ``other`` by one edit; the latter are as long, or one letter longer."""
    a, b = short[None], other[:, None]
    if short.shape[1] == other.shape[1]:
        return (a != b).sum(axis=2) == 1

    def common(same: np.ndarray) -> np.ndarray:
        return np.where(same.all(axis=2), same.shape[2], same.argmin(axis=2))

    return common(a == b[..., :-1]) + common((a == b[..., 1:])[..., ::-1]) >= short.shape[1]


def near_words(points: np.ndarray, queries: np.ndarray, short: np.ndarray, other: np.ndarray):
    """Search a k-d tree over ``points`` with all ``queries`` at once.  Yields index
    arrays (point, query) of words one edit apart; ``short`` and ``other`` hold the
    letters of the points and of the queries."""
    nodes = [(np.arange(len(points)), np.arange(len(queries)))]
    while nodes:
        held, asked = nodes.pop()
        box, at = points[held], queries[asked]
        low, high = box.min(axis=0), box.max(axis=0)
        asked = asked[(np.maximum(low - at, 0) + np.maximum(at - high, 0)).sum(axis=1) <= REACH]
        if not len(asked):
            continue
        widest = int(np.argmax(high - low))
        if len(held) > LEAF and high[widest] > low[widest]:
            values = box[:, widest]
            # The highest value always goes to the right, so that neither side is empty.
            left = values <= min(np.partition(values, len(values) // 2)[len(values) // 2], high[widest] - 1)
            nodes += [(held[left], asked), (held[~left], asked)]
            continue
        for k in range(0, len(held), LEAF):
            part = held[k:k + LEAF]
            q, p = np.nonzero(_one_apart(short[part], other[asked]))
            yield part[p], asked[q]


def _search(table: pa.Table) -> pa.Table:
    """Near words within one group of words of two neighbouring lengths."""
    words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
    longer, data = (table.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("longer", "data"))
    first = table.column("side")[0].as_py() == 0
    # Other halves are out of reach: their numbers lie further apart.
    _, half = np.unique(np.array(table.column("half").to_pylist(), dtype=object).astype(str), return_inverse=True)
    # A word's rank among all of the group: most frequent first, then in letter order.
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    found, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))

    def side(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.flatnonzero(chosen)
        letters = np.frombuffer("".join(words[i] for i in at).encode("latin-1"), np.uint8).reshape(len(at), -1)
        places = np.arange(len(at))[:, None] * 90 + _PLACE[letters]
        counts = np.bincount(places.ravel(), minlength=90 * len(at)).reshape(-1, 90)
        return at, letters, np.column_stack([half[at] * (REACH + 1), counts]).astype(np.int32)

    if data.any():
        kept, short, points = side(data)
        for chosen in (~longer, longer):
            if not chosen.any():
                continue
            asked, other, queries = side(chosen)
            for p, q in near_words(points, queries, short, other):
                # A pair counts where its halves agree, and only once if both do.
                new = half[kept[p]] == half[asked[q]]
                if chosen is longer and not first:
                    h = short.shape[1] // 2
                    new &= (short[p, :h] != other[q, :h]).any(axis=1)
                p, q = kept[p[new]], asked[q[new]]
                np.add.at(found, q, 1)
                np.minimum.at(best, q, rank[p])
                if chosen is longer:
                    np.add.at(found, p, 1)
                    np.minimum.at(best, p, rank[q])
    hit = np.flatnonzero(found)
    forms = [order[r] for r in best[hit]]
    return pa.table({"word": pa.array([words[i] for i in hit], pa.string()), "n_near": found[hit],
                     "form": pa.array([words[i] for i in forms], pa.string()), "form_n": n[forms].astype(np.int64)})


def near_counts(words: DataFrame, letters: int) -> DataFrame:
    """For every word with near ones: their number ``n_near``, and the most frequent of
    them with its count (``form``, ``form_n``; ties: the smallest in letter order).

    ``words`` holds distinct words of Latin letters and their counts ``n``; a tree gets
    words of about ``letters`` letters together.
    """
    size = F.char_length("word")
    # A word meets those one letter longer in trees of its own length, and those one letter shorter in trees of theirs.
    dealt = words.select("word", "n", F.explode(F.array(*[F.struct(
        (size - longer).alias("low"), F.lit(bool(longer)).alias("longer"), F.lit(s).alias("side"))
        for longer in (0, 1) for s in (0, 1)])).alias("t")).select("word", "n", "t.*")
    cut = F.floor(F.col("low") / 2).cast("int")
    dealt = dealt.withColumn("half", F.when(F.col("side") == 0, F.substring("word", F.lit(1), cut)).otherwise(
        F.substring("word", cut + 1 + F.col("longer").cast("int"), size)))
    # One row per length, and one per half that alone fills a tree: there are few of both.
    lengths = words.groupBy(size.alias("low")).agg(F.ceil(F.sum(size) / letters).alias("parts"))
    large = dealt.where(~F.col("longer")).groupBy("low", "side", "half").agg(
        F.ceil(F.sum("low") / letters).cast("int").alias("pieces")).where("pieces > 1")
    placed = dealt.join(F.broadcast(lengths), "low").join(F.broadcast(large), ["low", "side", "half"], "left").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)))
    # The words of a large half are dealt over several trees, and all of them are searched.
    own = F.pmod(F.xxhash64("word"), F.coalesce("pieces", F.lit(1))) == F.col("piece")
    groups = placed.select("word", "n", "longer", (own & ~F.col("longer")).alias("data"), "side", "half", "low", "piece",
                           F.pmod(F.xxhash64("half"), "parts").alias("part"))
    found = groups.groupBy("low", "side", "part", "piece").applyInArrow(
        _search, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("_best")).select(
        "word", "n_near", F.col("_best.form").alias("form"), (-F.col("_best.n")).alias("form_n"))


def spelling_variants(words: DataFrame, times: int = 5, letters: int = LETTERS) -> DataFrame:
    """Group the spellings of words around their most frequent forms.

    ``words`` holds distinct ``word``s of Latin letters and their counts ``n``, as
    ``count_words`` gives them.  Words are near if they differ by one inserted, deleted
    or replaced letter.  A word's ``form`` is its most frequent near word, if that
    is at least ``times`` as frequent; else NULL, with ``form_n``.  ``root`` is the word
    at the end of the chain of forms, or the word itself.  ``n_near`` counts near words.

    An empty table gives an empty result.  Missing words are left out.
    """
    words = cut_lineage(words.where("word IS NOT NULL").select("word", "n"))
    usual = F.col("form_n") >= times * F.col("n")
    joined = cut_lineage(words.join(near_counts(words, letters), "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")))
    # Counts rise from form to form, so chains are short; each round doubles the steps taken.
    steps = joined.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        steps = cut_lineage(steps.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return joined.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spelling variants of all words of the documents."""
    docs = read_table(spark, source_dir, "documents")
    return spelling_variants(count_words(docs.select(F.explode(letter_runs(text_of())).alias("word"))))
