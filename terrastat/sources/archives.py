"""Readers of zipped census archives.

Each yearly archive holds, among other members, the course file: the first
member whose upper-cased name contains ``CURSO`` and ends in ``.CSV``. Archives
are listed with Spark's binary file source (one row per archive, so the work
spreads by archive) and decoded on the executors: the member is streamed out of
the archive and parsed in chunks by pandas' C parser. A task holds one chunk of
rows at a time, whatever the archive's size. Only where the archives lie in a store
that tasks cannot open as files does Spark hand over each compressed archive whole.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.sources.delimited import YEAR_IN_PATH, year_of_path

# Executors need not have this package installed: the Python functions of this
# module travel with each task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 50_000


def course_member(names: Sequence[str], token: str = "CURSO", suffix: str = ".CSV") -> str | None:
    """The first member name whose upper-cased form contains ``token`` and ends in ``suffix``."""
    for name in names:
        up = name.upper()
        if token in up and up.endswith(suffix):
            return name
    return None


def archive_rows(columns: Sequence[str], encoding: str, sep: str):
    """A mapInPandas function from (year, file, content) archive rows to text rows. An archive
    without content is opened as a file."""
    cols = list(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for year, file, content in zip(batch["year"], batch["file"], batch["content"]):
                with zipfile.ZipFile(file if content is None else io.BytesIO(content)) as zf:
                    member = course_member([i.filename for i in zf.infolist()])
                    if member is None:
                        continue
                    with zf.open(member) as raw:
                        reader = pd.read_csv(raw, sep=sep, dtype=str, encoding=encoding,
                                             keep_default_na=False, na_filter=False,
                                             quotechar='"', doublequote=True,
                                             usecols=lambda c: c in cols,
                                             chunksize=CHUNK_ROWS)
                        for chunk in reader:
                            out = pd.DataFrame({"year": year}, index=chunk.index)
                            for c in cols:
                                out[c] = chunk[c] if c in chunk.columns else None
                            yield out

    return decode


def scan_zipped_csv(spark: SparkSession, path: str, columns: Sequence[str],
                    encoding: str = "latin-1", sep: str = ";",
                    year_pattern: str = YEAR_IN_PATH) -> DataFrame:
    """Course rows of every ``.zip`` archive below ``path``: ``year`` from the archive
    name, then ``columns`` as text (a column the member lacks is null)."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]")
                .option("recursiveFileLookup", "true").load(path))
    as_files = all(name.startswith("file:") for name in archives.inputFiles())
    archives = archives.select(
        year_of_path(F.col("path"), year_pattern).alias("year"), F.regexp_replace("path", "^file:/+", "/").alias("file"),
        (F.lit(None).cast("binary") if as_files else F.col("content")).alias("content"))
    schema = "year int, " + ", ".join(f"`{c}` string" for c in columns)
    return archives.mapInPandas(archive_rows(columns, encoding, sep), schema)
