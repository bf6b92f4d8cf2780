"""CSV tables with a header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kiln.sources.objects import list_objects
from kiln.sources.records import csv_records

# Field texts that mean "missing" in a CSV file: the default NA tokens of the
# pandas CSV reader, which the feed files were written for.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A field and the comma before it; commas inside double quotes belong to the field.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def split_csv(line: Column) -> Column:
    """Fields of a CSV record: split at commas outside double quotes; a quoted
    field loses its quotes and doubled quotes inside become one."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


#: Types tried in turn for a column of unknown type; text is what remains.
_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")


def _inferred(df: DataFrame) -> dict[str, str]:
    """The first type that holds every value of each text column; one pass."""
    def misfits(name: str, kind: str):
        c = F.col(f"`{name}`")
        return F.count_if(c.isNotNull() & c.try_cast(kind).isNull())

    fits = df.agg(*[misfits(c, t).alias(f"{i}_{t}") for i, c in enumerate(df.columns) for t in _TYPES],
                  *[F.count(F.col(f"`{c}`")).alias(f"{i}_n") for i, c in enumerate(df.columns)]).first()
    return {c: next((t for t in _TYPES if fits[f"{i}_n"] and not fits[f"{i}_{t}"]), "string")
            for i, c in enumerate(df.columns)}


def read_csv_table(spark: SparkSession, path: str,
                   schema: StructType | str | None = None) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, into a DataFrame.

    With ``schema`` the columns are typed by it; without, each gets the first
    type that fits all its values (one extra pass over the data).  Quoted fields
    use doubled quotes and may hold line breaks; a large file is still read by several tasks.
    Fields holding one of ``MISSING_TOKENS`` are NULL before types are looked for, and NaN in
    double columns becomes NULL too.  Names that start with ``_`` or ``.`` are passed over, as
    Spark's own writers put marks there.
    """
    files = (list_objects(spark, path).withColumn("address", F.col("path"))
             .where(~F.element_at(F.split("path", "/"), -1).rlike("^[_.]")))
    lines = csv_records(files).withColumn("line", F.regexp_replace("line", r"\r\z", "")).where("line != ''")
    header = lines.where("line_no = 0").select(split_csv(F.col("line")).alias("names")).first()
    if header is None:
        raise ValueError(f"no header in {path}")
    wanted = schema if isinstance(schema, StructType) or schema is None else StructType.fromDDL(schema)
    names = wanted.names if wanted else header["names"]
    fields = lines.where("line_no > 0").select(split_csv(F.col("line")).alias("f"))
    text = fields.select(*[F.get("f", i).alias(name) for i, name in enumerate(names)])
    values = text.select(*[F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c)
                           for c in text.columns])
    types = {f.name: f.dataType for f in wanted} if wanted else _inferred(values)
    typed = values.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) for c in values.columns])
    return typed.select(*[F.nullif(F.col(f"`{c}`"), F.lit(float("nan"))).alias(c)
                          if kind in ("double", "float") else F.col(f"`{c}`") for c, kind in typed.dtypes])
