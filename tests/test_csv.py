"""Quoted multi-line CSV keeps free text intact."""

from __future__ import annotations

from marketflow.plans.diagnostics import csv_roundtrip
from marketflow.plans.refresh import land_bronze, read_bronze
from marketflow.sources.csv import read_csv, read_raw_csv, write_csv
from marketflow.sources.raw import read_raw_tables
from marketflow.sources.store import TableStore
from tests.rawdata import table

# Made-up review texts with line breaks, quotes, emoji, accents and outer spaces.
TEXTS = ["linha um\nlinha dois", 'ele disse "ótimo", "sim"', "crlf\r\nend", "  espaços  ", "emoji 👍🏽 ✌️",
         "", None, "a,b;c", '"', "x" * 5000]


def reviews(spark):
    return table(spark, "order_reviews", [
        {"review_id": f"r{i}", "order_id": f"o{i}", "review_score": (i % 5) + 1 if i != 3 else None, "review_comment": t,
         "review_comment_title": t if i % 2 else None} for i, t in enumerate(TEXTS)])


def test_round_trip_keeps_every_column(spark, scratch):
    out = {r.review_score: r for r in csv_roundtrip(spark, reviews(spark), f"{scratch}/r", "review_score").collect()}
    assert all(r.same == 1 and r.rows_in == r.rows_out for r in out.values())
    assert None in out


def test_multiline_read_keeps_text(spark, scratch):
    df = reviews(spark)
    write_csv(df, f"{scratch}/r")
    back = {r.review_id: r.review_comment for r in read_csv(spark, f"{scratch}/r", df.schema).collect()}
    assert back["r0"] == "linha um\nlinha dois" and back["r1"] == TEXTS[1] and back["r2"] == "crlf\r\nend"
    assert back["r3"] == "  espaços  " and back["r9"] == "x" * 5000


def test_csv_and_parquet_extracts_give_the_same_bronze(spark, tiny, scratch):
    raw = read_raw_tables(spark, tiny)
    for name, df in raw.items():
        write_csv(df, f"{scratch}/in/{name}.csv")
    stores = [TableStore(spark, f"{scratch}/{kind}") for kind in ("csv", "parquet")]
    counts = [land_bronze(store, tables) for store, tables in zip(stores, (read_raw_csv(spark, f"{scratch}/in"), raw))]
    assert counts[0] == counts[1] and len(counts[0]) == 9
    for name, df in read_bronze(stores[0]).items():
        other = read_bronze(stores[1])[name].replace("", None)  # CSV cannot tell empty text from a missing one
        assert df.schema == other.schema
        assert df.exceptAll(other).isEmpty() and other.exceptAll(df).isEmpty(), name
