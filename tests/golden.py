"""A small hand-checked payout: made-up visit lines and registry rows."""

from __future__ import annotations

import datetime as dt

from visitpay import schema as S

LOADED = dt.datetime(2023, 4, 10, 9, 0, 0)

# src_row, doctor, site, study, visit_type, performed_on, participant_id, visit_desc, fee,
# sent, confirmed -- invented rows for the test.
LINES = [
    (0, "Bruno Lima", "Norte", "EST-1", "Consulta", "2023-03-20", "P-02", "V2", "200.00", "NAO", "SIM"),
    (1, "Ana Souza", "Sul", "EST-1", "Consulta", "2023-03-31", "P-09", "V3", "150.50", "NAO", "SIM"),
    (2, "Ana Souza", "Sul", "EST-1", "Consulta", "2023-03-01", "P-01", "V1", "150.50", "NAO", "SIM"),
    (3, "Ana Souza", "Sul", "EST-1", "Consulta", "2023-03-15", "P-01", "V1", "150.50", "NAO", "SIM"),
    (4, "Ana Souza", "Sul", "EST-1", "Consulta", "2023-03-16", "P-03", "V1", "90.00", "NAO", "SIM"),
    (5, "Ana Souza", "Sul", "EST-1", "Consulta", "2023-04-01", "P-01", "V2", "150.50", "NAO", "SIM"),
    (6, "Ana Souza", "Sul", "EST-1", "Consulta", "2023-03-02", "P-04", "V1", "150.50", "SIM", "SIM"),
    (7, "Bruno Lima", "Norte", "EST-1", "Consulta", "2023-03-21", "P-05", "V1", "200.00", "NAO", "NAO"),
    (8, "Bruno Lima", "Norte", "EST-1", "Consulta", "2023-03-22", "P-06", "V1", "200.00", "NÃO", "SIM"),
    (9, "Bruno Lima", None, "EST-2", "Retorno", "2023-03-23", "P-07", "V4", "80.00", "NAO", "SIM"),
    (10, "Célia Rocha", "Sul", "EST-2", "Retorno", "2023-03-05", "P-08", "V1", "75.25", "NAO", "SIM"),
    (11, "Davi Melo", "Norte", "EST-2", "Retorno", None, "P-10", "V1", "60.00", "NAO", "SIM"),
]

REGISTRY = [
    ("Ana Souza", "00000000001", "Clinica A", "00000000000001"),
    ("Bruno Lima", "00000000002", "Clinica B", "00000000000002"),
    ("Davi Melo", "00000000003", "Clinica D", "00000000000003"),
    ("Eva Prado", "00000000004", "Clinica E", "00000000000004"),
]

EMAIL = ("Olá, seguem os pagamentos médicos para esse mês.\n"
         "Os pagamentos são referentes a atendimento em ensaios clínicos para os médicos:\n\n"
         "Medico: Bruno Lima. Valor a ser pago: R$200.00\n"
         "Medico: Ana Souza. Valor a ser pago: R$692.00\n"
         "Medico: Célia Rocha. Valor a ser pago: R$75.25\n"
         "Medico: Davi Melo. Valor a ser pago: R$0.00\n"
         "\nFavor confirmar o recebimento deste e-mail.")


def raw_lines(spark, extra=()):
    rows = [("golden.xlsx", *row, LOADED) for row in [*LINES, *extra]]
    return spark.createDataFrame(rows, S.RAW_VISIT_SCHEMA)


def registry(spark):
    return spark.createDataFrame(REGISTRY, S.REGISTRY_SCHEMA)


def write_tables(spark, folder):
    """Write the golden rows as a folder of Parquet tables."""
    raw_lines(spark).write.mode("overwrite").parquet(f"{folder}/trial_visits.parquet")
    registry(spark).write.mode("overwrite").parquet(f"{folder}/doctor_registry.parquet")
    return folder
