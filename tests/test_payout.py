"""The payout job end to end on the hand-checked rows: files, order and reruns."""

from __future__ import annotations

import hashlib
import os
import zipfile
from itertools import groupby

from visitpay import schema as S
from visitpay.operators import lines
from visitpay.plans import payout
from visitpay.sources.xlsx_reader import Workbook

import golden


def _payable(spark):
    return lines.filter_payable(lines.type_visit_lines(golden.raw_lines(spark)))


def test_archive_members_and_text(spark, scratch):
    result = payout.run_payout(_payable(spark), "2023-04-10", 1, scratch + "/out")
    members = result.members.orderBy("ordinal").collect()
    assert [m.member_name for m in members] == [
        "Honorario_medico_Bruno Lima_2023-04-10.xlsx",
        "Honorario_medico_Ana Souza_2023-04-10.xlsx",
        "Honorario_medico_Célia Rocha_2023-04-10.xlsx",
        "Honorario_medico_Davi Melo_2023-04-10.xlsx",
        "Texto_para_email.txt"]
    assert {m.archive_name for m in members} == {S.ARCHIVE_NAME}
    path = os.path.join(scratch, "out", "archives", S.ARCHIVE_NAME)
    with zipfile.ZipFile(path) as z:
        assert z.namelist() == [m.member_name for m in members]
        assert z.read("Texto_para_email.txt").decode("utf-8") == golden.EMAIL
        ana = Workbook(z.read(members[1].member_name))
        davi = Workbook(z.read(members[3].member_name))
    assert ana.sheet_names == [S.SUMMARY_SHEET, S.DETAIL_SHEET]
    rows = dict(ana.rows(S.SUMMARY_SHEET))
    assert rows[5] == {6: "Total a pagar:", 7: "692"}
    detail = dict(ana.rows(S.DETAIL_SHEET))
    assert [detail[n][0] for n in sorted(detail) if n > 1] == ["1", "2", "3", "4", "5"]
    assert dict(davi.rows(S.SUMMARY_SHEET))[2] == {6: "Total a pagar:", 7: "0"}
    rejects = sorted((r.src_row, r.reason) for r in result.rejects.collect())
    assert rejects == [(9, "site"), (11, "month")]
    assert not [name for _, folders, files in os.walk(scratch) for name in [*folders, *files]
                if name == "_staging" or name.endswith(".part")]


def test_rerun_gives_same_bytes(spark, scratch):
    out = scratch + "/out"
    payout.run_payout(_payable(spark), "2023-04-10", 1, out)
    first = hashlib.sha256(open(os.path.join(out, "archives", S.ARCHIVE_NAME), "rb").read())
    payout.run_payout(_payable(spark), "2023-04-10", 1, out)
    second = hashlib.sha256(open(os.path.join(out, "archives", S.ARCHIVE_NAME), "rb").read())
    assert first.hexdigest() == second.hexdigest()


def test_bundles_split_doctors(spark, scratch):
    result = payout.run_payout(_payable(spark), "2023-04-10", 3, scratch + "/out")
    members = result.members.collect()
    per_bundle = {}
    for m in members:
        per_bundle.setdefault(m.bundle_id, []).append(m)
    assert set(per_bundle) == {0, 1, 2}
    for bundle in per_bundle.values():
        ordered = sorted(bundle, key=lambda m: m.ordinal)
        assert ordered[-1].member_name == S.EMAIL_MEMBER
        assert [m.ordinal for m in ordered] == list(range(1, len(ordered) + 1))
    assert sum(1 for m in members if m.doctor) == 4
    archives = result.archives.collect()
    assert len({a.archive_name for a in archives}) == len(archives)


def test_strict_mode_rejects_unregistered(spark, scratch):
    data = golden.write_tables(spark, scratch + "/tables")
    members = payout.registered_payout_run(spark, data, "2023-04-10", 1, scratch + "/out")
    doctors = [m.doctor for m in members.orderBy("ordinal").collect() if m.doctor]
    assert doctors == ["Bruno Lima", "Ana Souza", "Davi Melo"]
    rejects = spark.read.parquet(scratch + "/out/rejects").collect()
    assert ("unregistered", 10) in {(r.reason, r.src_row) for r in rejects}


def test_workbooks_are_not_compressed_twice(spark, scratch):
    payout.run_payout(_payable(spark), "2023-04-10", 1, scratch + "/out")
    with zipfile.ZipFile(f"{scratch}/out/archives/{S.ARCHIVE_NAME}") as archive:
        workbooks = [m for m in archive.infolist() if m.filename.endswith(".xlsx")]
    assert workbooks and all(m.compress_type == zipfile.ZIP_STORED for m in workbooks)
