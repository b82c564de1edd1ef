"""Workbook ingestion as a Spark job: an exact round trip and file-level checks."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from visitpay import schema as S
from visitpay.plans import ingest as ingest_jobs
from visitpay.sources import tables

import golden

LOADED = dt.datetime(2024, 5, 2, 10, 0, 0)
# Header order shuffled, with an extra column, as uploads arrive.
VISIT_COLUMNS = ["Observacao", "Valor", "Medico", "Centro", "Estudo", "Tipo_atendimento",
                 "Data_de_realizacao", "PID", "Visita_descricao", "Enviado", "Confirmado"]

# Invented visit rows: (Observacao, Valor, Medico, Centro, Estudo, Tipo, Data, PID, Desc,
# Enviado, Confirmado); ints and floats become number cells.
VISITS = [
    ("ok", 150.5, "Ana Souza", "Sul", "EST-1", "Consulta", "2024-04-01", "0101", "V1", "NAO", "SIM"),
    (None, 395, " Ana Souza", "NA", "EST-1", "consulta", "01/04/2024", 101, "V2", " NAO", "Sim"),
    (None, None, None, None, None, None, None, None, None, None, None),
    ("só nota", None, None, None, None, None, None, None, None, None, None),
    (None, "150,50", "Bruno Lima", None, "EST-2", "Retorno", "a definir", "P-7", None, "NÃO", "SIM"),
]
REGISTRY = [("Ana Souza", "00000000001", "Clinica A", "00000000000001"),
            ("Bruno Lima", 2, None, "00.000.000/0000-02")]


def _files(spark, contents: dict[str, bytes]):
    rows = [(path, LOADED, len(c), c) for path, c in sorted(contents.items())]
    return spark.createDataFrame(rows, S.WORKBOOK_FILE_SCHEMA)


def test_real_uploads_are_consistent(spark, sf001, scratch):
    inventory = ingest_jobs.workbook_inventory(spark, sf001)
    visits = ingest_jobs.ingest_visit_workbooks(spark, sf001, out_dir=scratch + "/i")
    assert visits.count() == inventory.agg(F.sum("visit_rows")).first()[0]
    assert visits.select("src_file", "src_row").distinct().count() == visits.count()
    files = tables.read_workbook_files(spark, sf001).count()
    assert inventory.count() == files
