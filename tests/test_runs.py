"""The weekly run lists what it wrote, and run switches gate workbooks and messages."""

from __future__ import annotations

from fieldreports.jobs import delivery, run
from fieldreports.jobs.ranked import persist_detail
from fieldreports.plans.context import RunContext
from fieldreports.spec import DEFAULT_SPEC
from tests.conftest import folder


def test_weekly_run_lists_every_workbook_once(spark, out_dir):
    listing = run.weekly_run(spark, folder("sf0.001"), out_dir)
    rows = listing.collect()
    keys = [(r.report, r.level, r.area) for r in rows]
    assert len(keys) == len(set(keys))
    ranked = [r for r in rows if r.report == "ranked"]
    plan = [r for r in rows if r.report == "call_plan"]
    assert {r.level for r in ranked} == {"region", "district", "territory"}
    assert any(r.level == "national" for r in plan)
    assert all(r.artifact_name for r in rows)
    assert all(r.sheets >= 1 for r in rows)
    assert all(r.has_message for r in ranked if r.level == "region")
    again = run.weekly_run(spark, folder("sf0.001"), out_dir).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_gate_run_switches(spark):
    data = folder("sf0.001")
    full = run.gate_run(spark, data, run.RunOptions(test_sample=False))
    sample = run.gate_run(spark, data, run.RunOptions(test_sample=True))
    quiet = run.gate_run(spark, data, run.RunOptions(test_sample=False, no_send=True, header_only=True,
                                                     skip_territories=True))
    ranked_full = full.where("report = 'ranked'")
    ranked_sample = sample.where("report = 'ranked'").collect()
    assert {r.level for r in ranked_sample} == {"region", "district", "territory"}
    assert sum(1 for r in ranked_sample if r.level == "district") == 1
    assert all(r.has_message for r in ranked_sample)
    assert sum(1 for r in ranked_sample if r.level == "region") == 1
    assert ranked_full.where("level = 'region'").count() > 1
    assert quiet.where("has_message").count() == 0
    assert quiet.where("rows <> 0").count() == 0
    assert quiet.where("report = 'ranked' AND level = 'territory'").count() == 0
    district_sheets = {r.area: r.sheets for r in quiet.where("report = 'ranked' AND level = 'district'").collect()}
    assert district_sheets and all(n == 1 for n in district_sheets.values())


def test_switches_gate_workbooks_and_messages(spark, out_dir):
    data = folder("sf0.001")
    full = {(r.report, r.level, r.area): r for r in run.weekly_run(spark, data, out_dir).collect()}
    some = run.switched_run(spark, data, out_dir).collect()
    assert {(r.report, r.level) for r in some} == {("ranked", "region"), ("ranked", "district"), ("call_plan", "national")}
    for r in some:
        whole = full[r.report, r.level, r.area]
        assert (r.artifact_name, r.sheets, r.rows) == (whole.artifact_name, whole.sheets, whole.rows)
        assert r.has_message == (whole.has_message and r.level != "district")
    queued = [m.attachment for name in ("ranked_outbox", "call_plan_outbox")
              for m in spark.read.parquet(f"{out_dir}/{name}").collect()]
    assert sorted(queued) == sorted(r.artifact_name for r in some if r.has_message)


def test_a_run_keeps_its_rows_while_another_replaces_the_week(spark, out_dir):
    data = folder("sf0.001")
    ctx = RunContext(spark, data)
    detail = persist_detail(ctx, out_dir)
    expected = spark.read.parquet(f"{out_dir}/ranked_detail").count()
    some = run.switched_run(spark, data, out_dir)
    run.weekly_run(spark, data, out_dir)
    assert detail.count() == expected > 0
    assert {(r.report, r.level) for r in some.collect()} == {("ranked", "region"), ("ranked", "district"), ("call_plan", "national")}


def test_a_sample_run_writes_and_mails_the_sample_only(spark, out_dir):
    data = folder("sf0.001")
    full = {(r.report, r.level, r.area): r for r in run.weekly_run(spark, data, out_dir).collect()}
    for header_only in (False, True):
        spec = DEFAULT_SPEC.with_(sample_only=True, header_only=header_only)
        ranked = [r for r in run.weekly_run(spark, data, out_dir, spec).collect() if r.report == "ranked"]
        levels = [r.level for r in ranked]
        assert levels.count("region") == levels.count("district") == 1 and levels.count("territory") > 1 and all(r.has_message for r in ranked)
        territories = [r for r in ranked if r.level == "territory"]
        assert all(r.rows == (0 if header_only else full["ranked", r.level, r.area].rows) for r in territories)
        outbox = spark.read.parquet(f"{out_dir}/ranked_outbox").collect()
        assert {a for m in outbox for a in [*m.to, *m.cc]} == set(DEFAULT_SPEC.testers)
        assert sorted(m.attachment for m in outbox) == sorted(r.artifact_name for r in ranked)


def test_rehearsal_reaches_testers_only(spark, out_dir):
    data = folder("sf0.001")
    real = delivery.call_plan_outbox(spark, data, out_dir).collect()
    messages = delivery.rehearsal_outbox(spark, data, out_dir).collect()
    assert {a for m in messages for a in [*m.to, *m.cc]} == set(DEFAULT_SPEC.testers)
    plan = {(m.level, m.area): m for m in messages if m.report == "call_plan"}
    assert all(plan[m.level, m.area].body == m.body for m in real)
    assert spark.read.parquet(f"{out_dir}/call_plan_outbox").count() == len(real)
