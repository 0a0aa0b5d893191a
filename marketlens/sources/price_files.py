"""Price files in CSV form, with column names as people write them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.cleaning import clean_text, finite_or_null, mixed_date, plain_number, strip_ws
from marketlens.session import fresh_folder
from marketlens.sources.files import chunks, describe_files, open_stream
from marketlens.sources.prices import KEY, PRICE_COLUMNS, TEXT_COLUMNS

# A measured quantity, also in exponent form.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Other names of the canonical columns, in lower case with underscores.
COLUMN_ALIASES = {
    "date": "arrival_date",
    "arrival_dt": "arrival_date",
    "market_name": "market",
    "mandi": "market",
    "min_price_rs_quintal": "min_price",
    "minimum_price": "min_price",
    "max_price_rs_quintal": "max_price",
    "maximum_price": "max_price",
    "modal_price_rs_quintal": "modal_price",
    "model_price": "modal_price",
    "arrivals": "arrival_quantity",
    "arrival_qty": "arrival_quantity",
}


def canonical_header(name: str) -> str:
    """``Modal Price (Rs./Quintal)`` -> ``modal_price``."""
    plain = "".join(c if c.isascii() and c.isalnum() else " " for c in name.lower())
    joined = "_".join(plain.split())
    return COLUMN_ALIASES.get(joined, joined)


def canonical_headers(names: list[str]) -> list[str]:
    """Canonical column names; fails if two columns get the same one."""
    canonical = [canonical_header(n) for n in names]
    repeated = sorted({n for n in canonical if canonical.count(n) > 1})
    if repeated:
        raise ValueError(f"several columns stand for: {', '.join(repeated)}")
    return canonical


def canonicalise_headers(raw: DataFrame) -> DataFrame:
    """``raw`` under canonical column names; fails if two columns get the same one."""
    return raw.toDF(*canonical_headers(raw.columns))


def header_and_encoding(path: str) -> tuple[str, list[str]]:
    """Encoding of a file and the column names in its first record.

    A file that is not valid UTF-8 throughout is read as Latin-1, in which every byte is a letter.
    """
    import csv
    from codecs import getincrementaldecoder
    from io import TextIOWrapper

    encoding, decoder = "UTF-8", getincrementaldecoder("utf-8")()
    try:
        for piece in chunks(path):
            decoder.decode(piece)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        encoding = "ISO-8859-1"
    with open_stream(path) as stream:
        text = TextIOWrapper(stream, "utf-8-sig" if encoding == "UTF-8" else encoding, newline="")
        return encoding, next(csv.reader(text), [])


def read_price_files(spark: SparkSession, path: str, filters: dict[str, str] | None = None,
                     also: dict[str, str] | None = None) -> DataFrame:
    """Canonical observations from a CSV file or a folder of files, each with a header of its own.

    A value belongs to the name above it in its own file, whatever the order of the columns. Files
    with the same header and encoding are read together. Quoted text may hold commas, quotes and
    line breaks. Every value is read as text and then coerced, so an unreadable one becomes null
    and its row stays for the quality rules. ``filters`` keeps rows whose cleaned text equals the
    given value, by canonical column name. ``also`` names further columns to keep first, with their
    types. ``grade``, ``arrival_quantity`` and those of ``also`` may be absent from a file and are
    null then; any other missing column is an error, as is a folder without files.
    """
    filters, also = filters or {}, also or {}
    layouts: dict[tuple, list[str]] = {}
    for file, encoding, names in describe_files(spark, path, header_and_encoding, "encoding string, names array<string>").collect():
        if names:  # an empty file has no rows
            layouts.setdefault((encoding, *names), []).append(file)
    parts = []
    for (encoding, *names), files in sorted(layouts.items()):
        columns = canonical_headers(names)
        missing = sorted({*KEY, *PRICE_COLUMNS, *filters} - set(columns))
        if missing:
            raise ValueError(f"{files[0]} lacks required columns: {', '.join(missing)}")
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        raw = spark.read.csv(files, schema=schema, header=True, encoding=encoding, multiLine=True, quote='"', escape='"')
        for column, value in filters.items():
            raw = raw.where(F.col(column).contains(value) & (clean_text(column) == value))
        absent = [c for c in ("grade", "arrival_quantity", *also) if c not in columns]
        raw = raw.select("*", *[F.lit(None).cast("string").alias(c) for c in absent])
        quantity = strip_ws("arrival_quantity")
        parts.append(raw.select(
            *[strip_ws(c).try_cast(kind).alias(c) for c, kind in also.items()], *[clean_text(c).alias(c) for c in TEXT_COLUMNS],
            mixed_date("arrival_date").alias("arrival_date"), *[plain_number(c).alias(c) for c in PRICE_COLUMNS],
            finite_or_null(F.when(quantity.rlike(NUMBER), quantity.try_cast("double"))).alias("arrival_quantity")))
    if not parts:
        raise ValueError(f"no price files in {path}")
    return reduce(DataFrame.unionByName, parts)


def write_price_files(spark: SparkSession, path: str, out: str, **options) -> str:
    """Write the canonical observations of price files as Parquet into a new run folder; returns its path."""
    folder = fresh_folder(out)
    read_price_files(spark, path, **options).write.parquet(folder)
    return folder
