"""From delivered assessment workbooks to one typed assessment table for the quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions.numbers import decimal_comma, whole_or_null
from terrastat.sources.delimited import year_of_path
from terrastat.sources.headers import Words
from terrastat.sources.workbooks import workbook_rows

#: The measures, in the order of the landed table.
MEASURES = ("participants", "idd", "cc", "cpc", "doctorate", "masters", "contract", "teaching", "infrastructure", "opportunity")

#: The words that tell a workbook's columns.
ASSESSMENT_WORDS: tuple[Words, ...] = (
    Words("course_id", ("CODIGO CURSO", "CO CURSO"), required=True),
    Words("area", ("AREA AVALIACAO", "AREA"), without="CODIGO", required=True),
    Words("state", ("SIGLA UF", "UF"), without="CODIGO IES", required=True),
    Words("locality_code", ("CODIGO MUNICIPIO", "CO MUNICIPIO"), required=True),
    Words("modality", ("MODALIDADE",)),
    Words("participants", ("CONCLUINTES PARTICIPANTES", "PARTICIPANTES"), without="PERCENTUAL", required=True),
    Words("idd", ("IDD",), without="PADRONIZADA FAIXA"),
    Words("cc", ("CONCEITO CURSO", "CC")),
    Words("cpc", ("CPC",), without="FAIXA ANO"),
    Words("doctorate", ("BRUTA DOUTORES", "DOUTORES"), without="PADRONIZADA", required=True),
    Words("masters", ("BRUTA MESTRES", "MESTRES"), without="PADRONIZADA", required=True),
    Words("contract", ("BRUTA REGIME", "REGIME TRABALHO"), without="PADRONIZADA", required=True),
    Words("teaching", ("BRUTA ORGANIZACAO", "ORGANIZACAO DIDATICO"), without="PADRONIZADA"),
    Words("infrastructure", ("BRUTA INFRAESTRUTURA", "INFRAESTRUTURA"), without="PADRONIZADA"),
    Words("opportunity", ("BRUTA OPORTUNIDADES", "BRUTA OPORTUNIDADE", "OPORTUNIDADE"), without="PADRONIZADA"),
)


def assessments_of(books: DataFrame, sheet: str | None = None) -> DataFrame:
    """One typed row per row of the workbooks (``path``, ``content``), exact repeats included.

    The cycle is the year in the workbook's name. Text stays as given, empty cells are null.
    Measures may have a decimal comma or point; blank, ``SC`` or unreadable ones are null.
    """
    cells = workbook_rows(books, ASSESSMENT_WORDS, sheet)
    texts = [F.nullif(F.col(c), F.lit("")).alias(c) for c in ("area", "state", "locality_code", "modality")]
    return cells.select(whole_or_null("course_id").alias("course_id"), year_of_path(F.col("file")).alias("cycle"), *texts,
                        *[decimal_comma(c).alias(c) for c in MEASURES])


def land_assessments(books: DataFrame, path: str, sheet: str | None = None) -> DataFrame:
    """Write ``assessments_of`` the workbooks to ``path``, a new folder, and read it back."""
    assessments_of(books, sheet).write.parquet(path)
    return books.sparkSession.read.parquet(path)
