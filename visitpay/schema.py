"""Table schemas, column names and the fixed texts of the payout.

Internal column names are English; the workbooks that come in and go out use
the Portuguese sheet headers listed here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw visit lines: one row per sheet line, every cell as the text it held.
RAW_VISIT_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("src_row", T.LongType()),
    T.StructField("doctor", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("study", T.StringType()),
    T.StructField("visit_type", T.StringType()),
    T.StructField("performed_on", T.StringType()),
    T.StructField("participant_id", T.StringType()),
    T.StructField("visit_desc", T.StringType()),
    T.StructField("fee", T.StringType()),
    T.StructField("sent", T.StringType()),
    T.StructField("confirmed", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
RAW_VISIT_COLUMNS = [f.name for f in RAW_VISIT_SCHEMA.fields]
# Where a line was delivered.
POSITION = ["src_file", "src_row"]

REGISTRY_SCHEMA = T.StructType([
    T.StructField("doctor", T.StringType()),
    T.StructField("cpf", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("cnpj", T.StringType()),
])

REGISTRY_LOAD_SCHEMA = T.StructType([T.StructField("loaded_at", T.TimestampNTZType()),
                                     *REGISTRY_SCHEMA.fields])

FLAG_UPDATE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_row", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
])

WORKBOOK_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Typed visit line, the input of every payout operator.
TYPED_COLUMNS = ["src_file", "src_row", "doctor", "site", "study", "visit_type",
                 "performed_on", "month", "participant_id", "visit_desc", "fee",
                 "sent", "confirmed", "loaded_at"]

# Line order: position in the source, load time, then every other column.
LINE_ORDER = ["src_file", "src_row", "loaded_at", "doctor", "site", "study",
              "visit_type", "performed_on", "month", "participant_id",
              "visit_desc", "fee", "sent", "confirmed"]

# The six group keys of the payment summary, in sort order.
SUMMARY_KEYS = ["doctor", "site", "study", "month", "visit_type", "fee"]

# Reject reasons: the first null key of a payable line, in this order.
REJECT_REASONS = ["doctor", "site", "study", "month", "visit_type", "fee"]

FEE_TYPE = T.DecimalType(18, 2)
AMOUNT_TYPE = T.DecimalType(28, 2)

# Flag texts that make a line payable: not sent ("NAO") and confirmed ("SIM").
NOT_SENT = "NAO"
CONFIRMED = "SIM"
SENT = "SIM"

# Field names in the flag-change feed.
FIELD_SENT = "Enviado"
FIELD_CONFIRMED = "Confirmado"

# Sheet names and headers of the incoming workbooks.
VISIT_SHEET = "atendimentos_realizados"
REGISTRY_SHEET = "dados_medicos"
VISIT_HEADERS = {
    "Medico": "doctor",
    "Centro": "site",
    "Estudo": "study",
    "Tipo_atendimento": "visit_type",
    "Data_de_realizacao": "performed_on",
    "PID": "participant_id",
    "Visita_descricao": "visit_desc",
    "Valor": "fee",
    "Enviado": "sent",
    "Confirmado": "confirmed",
}
REGISTRY_HEADERS = {
    "Medico": "doctor",
    "CPF": "cpf",
    "Nome_CNPJ": "company_name",
    "CNPJ": "cnpj",
}

# Statement workbook: sheet names, headers and column widths (A..H).
SUMMARY_SHEET = "Pagar"
DETAIL_SHEET = "O que está sendo pago"
SUMMARY_HEADERS = ["Medico", "Centro", "Estudo", "Mes de Atendimento",
                   "Tipo_atendimento", "Valor", "Quantidade", "Total", "Visitas",
                   "Participantes"]
DETAIL_HEADERS = ["", "Medico", "Centro", "Estudo", "Tipo_atendimento",
                  "Mes de Atendimento", "PID", "Visita_descricao", "Valor"]
SUMMARY_WIDTHS = [50, 15, 20, 20, 50, 8, 20, 10]
DETAIL_WIDTHS = [50, 15, 20, 20, 35, 8, 20, 50]
TOTAL_LABEL = "Total a pagar:"

# File names of the payout artifacts.
STATEMENT_PREFIX = "Honorario_medico_"
STATEMENT_SUFFIX = ".xlsx"
EMAIL_MEMBER = "Texto_para_email.txt"
ARCHIVE_NAME = "planilas_pagamento_medico_do_mes.zip"

# Cover e-mail text: greeting, one line per doctor, closing.
EMAIL_GREETING = ("Olá, seguem os pagamentos médicos para esse mês.\n"
                  "Os pagamentos são referentes a atendimento em ensaios clínicos "
                  "para os médicos:\n\n")
EMAIL_LINE_PREFIX = "Medico: "
EMAIL_LINE_MIDDLE = ". Valor a ser pago: R$"
EMAIL_CLOSING = "\nFavor confirmar o recebimento deste e-mail."

# Seed of the 64-bit xxHash that assigns doctors to archives.
BUNDLE_HASH_SEED = 42
