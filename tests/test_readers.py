"""File readers on small made-up files: encodings per file, archives, headers."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from terrastat.sources.archives import scan_zipped_csv


def test_archive_takes_first_matching_member(spark):
    folder = tempfile.mkdtemp(prefix="terrastat-zip-")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("readme.txt", "made up for the test")
        zf.writestr("dados/microdados_cursos_2020.csv", "label;seats\nFarmácia;5\n".encode("latin-1"))
        zf.writestr("extra/CURSOS_copia.CSV", "label;seats\nOther;1\n".encode("latin-1"))
    with open(os.path.join(folder, "censo_2020.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    rows = [tuple(r) for r in scan_zipped_csv(spark, folder, ["label", "seats"]).collect()]
    assert rows == [(2020, "Farmácia", "5")]


def test_archives_are_not_loaded_whole(spark, workdir):
    with zipfile.ZipFile(os.path.join(workdir, "censo 2020.zip"), "w") as zf:  # made up for the test
        zf.writestr("CURSOS.CSV", "label;seats\n" + "Farmacia;5\n" * 1000)
    limit = "spark.sql.sources.binaryFile.maxLength"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1000")
    try:
        assert scan_zipped_csv(spark, workdir, ["label", "seats"]).distinct().collect() == [(2020, "Farmacia", "5")]
    finally:
        spark.conf.set(limit, before)
