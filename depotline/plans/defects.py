"""Defect (wiring mismatch) SLA analysis.

A ticket has defect reports and treatment documents, and workflow instances whose log records
submissions and consents. Five handling stages run one after another; each gets a deadline of
two working hours after its start, its working minutes, an on-time status and a responsible
team. Dashboards summarise the stages per month.

Where a ticket has several reports or treatments, the one with the largest id is used, chosen
with ``max_by`` aggregates (no pairing of every report with every treatment).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import decode_codes, is_present, split_levels
from ..functions.time import DEFAULT_AS_OF, epoch_millis, month_start, ts_lit
from ..operators.people import lookup_roles, person_dimension
from ..operators.workflow import milestones, workflow_instances
from ..operators.worktime import WorkCalendar, sla_status
from ..sources.tables import Tables

# Report and treatment status codes and their labels.
REPORT_STATUS = {"A": "draft", "B": "awaiting response", "C": "responded", "D": "transferring", "E": "handled", "F": "closed"}
TREATMENT_STATUS = {
    "A": "processing", "B": "diagnosing", "C": "accepted", "D": "rectifying", "F": "in acceptance",
    "G": "incomplete", "H": "finished",
}

BUDGET_MINUTES = 120
ON_TIME_NORM = 0.8


@dataclass(frozen=True)
class Stage:
    idx: int
    name: str
    open_code: str  # status code of the stage's document while the stage is open
    document: str  # "report" or "treatment": whose status tells whether the stage is open


# The five handling stages in order.
STAGES: tuple[Stage, ...] = (
    Stage(1, "response", "B", "report"),
    Stage(2, "first_diagnosis", "A", "treatment"),
    Stage(3, "second_diagnosis", "B", "treatment"),
    Stage(4, "rework", "D", "treatment"),
    Stage(5, "acceptance", "F", "treatment"),
)


@dataclass
class DefectInputs:
    reports: DataFrame
    treatments: DataFrame
    instances: DataFrame
    log: DataFrame
    staff: DataFrame
    overrides: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "DefectInputs":
        t = Tables(spark, base)
        return cls(t.defect_reports, t.defect_treatments, t.flow_instances, t.flow_log, t.staff, t.holiday_overrides)


# --- per-ticket documents ---------------------------------------------------------------------


def pair_tickets(reports: DataFrame, treatments: DataFrame) -> DataFrame:
    """Every (report, treatment) with equal ticket number, plus unmatched reports and treatments.

    Written as a left join plus an anti-join rather than one full outer join: the rows are the same,
    but adaptive execution can split a heavily repeated ticket number across tasks. The anti-join needs
    each reported ticket number only once.
    """
    r = reports.select("ticket_no", F.col("id").alias("report_id"))
    t = treatments.select("ticket_no", F.col("id").alias("treatment_id"))
    reported = r.join(t, "ticket_no", "left").select("ticket_no", "report_id", "treatment_id")
    lone = t.join(r.select("ticket_no").distinct(), "ticket_no", "left_anti")
    return reported.unionByName(lone.select("ticket_no", F.lit(None).cast("long").alias("report_id"), "treatment_id"))


def ticket_documents(reports: DataFrame, treatments: DataFrame) -> DataFrame:
    """One row per ticket number: its chosen report ``r`` and treatment ``t`` (structs, the
    largest id of each) and the latest ``responded_at`` over all its reports.

    Reports and treatments are stacked and reduced in a single aggregation by ticket number, so
    the result comes out hash-partitioned on it for the joins that follow.
    """
    l1, l2 = split_levels("cause")
    r = reports.where(F.col("ticket_no").isNotNull()).select(
        "ticket_no",
        F.col("id").alias("_rid"),
        F.struct("id", "bill_status", "project", "responder", "transferee", "rectifier", "reporter").alias("_r"),
        "responded_at",
    )
    t = treatments.where(F.col("ticket_no").isNotNull()).select(
        "ticket_no",
        F.col("id").alias("_tid"),
        F.struct(
            "id", "bill_status", "created_at", "rework_executor", "diagnostician", "component",
            "inherited_component", "responsible_unit", "cause", l1.alias("cause_l1"), l2.alias("cause_l2"),
        ).alias("_t"),
    )
    return (
        r.unionByName(t, allowMissingColumns=True)
        .groupBy("ticket_no")
        .agg(
            F.max_by("_r", "_rid").alias("r"),
            F.max("responded_at").alias("responded_at"),
            F.max_by("_t", "_tid").alias("t"),
        )
    )


def ticket_milestones_of(inputs: DefectInputs) -> DataFrame:
    inst = workflow_instances(inputs.instances, inputs.reports, distinct=False)
    return milestones(inst, inputs.log)


def ticket_frame(inputs: DefectInputs) -> DataFrame:
    """Ticket documents with their workflow milestones."""
    return ticket_documents(inputs.reports, inputs.treatments).join(ticket_milestones_of(inputs), "ticket_no", "left")


def _stage_struct(stage: Stage, start: Column, end: Column, owner: Column, doc_status: Column) -> Column:
    return F.struct(
        F.lit(stage.idx).alias("idx"),
        F.lit(stage.name).alias("stage"),
        start.alias("start_at"),
        end.alias("end_at"),
        owner.alias("owner_no"),
        (doc_status == F.lit(stage.open_code)).alias("is_open"),
    )


def stage_rows(tickets: DataFrame, *carried: Column) -> DataFrame:
    """Five rows per ticket: stage, start, end, owner and whether the stage is open now.

    Each row also has the columns of its ticket that are ``carried`` along.
    """
    r, t = F.col("r"), F.col("t")
    owners = {
        "response": F.coalesce(r["responder"], r["transferee"], r["rectifier"]),
        "first_diagnosis": t["rework_executor"],
        "second_diagnosis": t["diagnostician"],
        "rework": t["rework_executor"],
        "acceptance": r["reporter"],
    }
    bounds = {
        "response": (F.col("report_submitted_at"), F.col("responded_at")),
        "first_diagnosis": (t["created_at"], F.col("treatment_submitted_at")),
        "second_diagnosis": (F.col("treatment_submitted_at"), F.col("diagnosed_at")),
        "rework": (F.col("diagnosed_at"), F.col("reworked_at")),
        "acceptance": (F.col("reworked_at"), F.col("accepted_at")),
    }
    structs = [
        _stage_struct(
            s, bounds[s.name][0], bounds[s.name][1], owners[s.name],
            r["bill_status"] if s.document == "report" else t["bill_status"],
        )
        for s in STAGES
    ]
    return tickets.select("ticket_no", *carried, F.inline(F.array(*structs)))


def with_sla(
    rows: DataFrame,
    calendar: WorkCalendar,
    as_of: datetime,
    budget_minutes: float = BUDGET_MINUTES,
    start: str = "start_at",
    end: str = "end_at",
) -> DataFrame:
    """Add ``due_at``, ``work_minutes`` and ``status`` for intervals ``[start, end)``."""
    rows = calendar.with_clock(rows, start, "_start_clock")
    rows = calendar.with_deadline(rows, start, budget_minutes, "due_at", clock_col="_start_clock")
    rows = calendar.with_minutes_between(rows, start, end, "work_minutes", start_clock="_start_clock")
    rows = rows.drop("_start_clock")
    return rows.withColumn("status", sla_status(F.col("due_at"), F.col(end), ts_lit(as_of)))


def sla_stages(inputs: DefectInputs, as_of: datetime, budget_minutes: float = BUDGET_MINUTES) -> DataFrame:
    """Stage rows with deadlines, working minutes, statuses and the owner's team."""
    spark = inputs.reports.sparkSession
    calendar = WorkCalendar(spark, inputs.overrides)
    rows = with_sla(stage_rows(ticket_frame(inputs)), calendar, as_of, budget_minutes)
    teams = person_dimension(inputs.staff).select(F.col("employee_no").alias("_owner"), "team")
    return rows.join(teams, rows["owner_no"] == teams["_owner"], "left").drop("_owner")


def stage_owner_rows(inputs: DefectInputs) -> DataFrame:
    docs = ticket_documents(inputs.reports, inputs.treatments)
    for m in ("report_submitted_at", "treatment_submitted_at", "diagnosed_at", "reworked_at", "accepted_at"):
        docs = docs.withColumn(m, F.lit(None).cast("timestamp_ntz"))
    rows = stage_rows(docs)
    teams = person_dimension(inputs.staff).select(F.col("employee_no").alias("_owner"), "team")
    return rows.join(teams, rows["owner_no"] == teams["_owner"], "left").select(
        "ticket_no", "stage", "owner_no", "team"
    )


def month_filter(col: str, as_of: datetime) -> Column:
    return F.col(col) >= ts_lit(month_start(as_of))


# --- summaries over stage rows ----------------------------------------------------------------


def summarise_stages(stages: DataFrame, as_of: datetime, budget_minutes: float = BUDGET_MINUTES) -> DataFrame:
    """Per stage: open tickets now, the budget and this month's mean working minutes."""
    in_month = month_filter("start_at", as_of) & F.col("work_minutes").isNotNull()
    agg = stages.groupBy("idx", "stage").agg(
        F.count_if(F.coalesce(F.col("is_open"), F.lit(False))).alias("open_count"),
        F.avg(F.when(in_month, F.col("work_minutes"))).alias("avg_minutes"),
    )
    spine = stages.sparkSession.createDataFrame([(s.idx, s.name) for s in STAGES], "idx int, stage string")
    return spine.join(agg, ["idx", "stage"], "left").select(
        "idx",
        "stage",
        F.coalesce("open_count", F.lit(0)).cast("long").alias("open_count"),
        F.lit(int(budget_minutes)).cast("long").alias("budget_minutes"),
        "avg_minutes",
    )


def rate_teams(stages: DataFrame, as_of: datetime, norm: float = ON_TIME_NORM) -> DataFrame:
    """Per stage and non-NULL team, this month's on-time and decided counts, and per-stage flags."""
    rows = stages.where(month_filter("start_at", as_of) & F.col("team").isNotNull())
    per_team = rows.groupBy("idx", "stage", "team").agg(
        F.count_if(F.col("status") == "on_time").alias("ontime"),
        F.count_if(F.col("status").isin("on_time", "late")).alias("total"),
    )
    by_stage = Window.partitionBy("stage")
    team_rate = F.coalesce(F.try_divide(F.col("ontime"), F.col("total")), F.lit(0.0))
    return per_team.select(
        "idx",
        "stage",
        "team",
        "ontime",
        "total",
        (F.sum(team_rate).over(by_stage) >= F.lit(norm)).alias("trend"),
        F.try_divide(F.sum("ontime").over(by_stage), F.sum("total").over(by_stage)).cast("double").alias(
            "overall_rate"
        ),
    )


def month_tickets(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Tickets whose response stage started this month or later."""
    return tickets.where(month_filter("report_submitted_at", as_of))


def breakdown_tickets(tickets: DataFrame) -> DataFrame:
    """``(dimension, label, value)`` counts of tickets by component, project and responsible unit."""
    labels = F.array(
        F.struct(F.lit("component").alias("dimension"), F.col("t.component").alias("label")),
        F.struct(F.lit("project").alias("dimension"), F.col("r.project").alias("label")),
        F.struct(F.lit("responsible_unit").alias("dimension"), F.col("t.responsible_unit").alias("label")),
    )
    return (
        tickets.select(F.inline(labels))
        .where(is_present("label"))
        .groupBy("dimension", "label")
        .agg(F.count(F.lit(1)).alias("value"))
    )


def cause_tree(tickets: DataFrame) -> DataFrame:
    """Count tree of causes: ``path`` is level 1 followed by the pieces of level 2 split on '_'.

    One row per distinct prefix of any path; ``value`` counts tickets whose whole path equals it,
    NULL if none. Paths are counted first, so each prefix row comes from one row per distinct
    path rather than one per ticket.
    """
    paths = (
        tickets.where(is_present(F.col("t.cause_l1")))
        .select(F.concat(F.array(F.col("t.cause_l1")), F.split(F.col("t.cause_l2"), "_")).alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    prefixes = paths.select(
        "path", "n", F.explode(F.sequence(F.lit(1), F.size("path"))).alias("depth")
    ).select(
        F.slice("path", F.lit(1), F.col("depth")).alias("prefix"),
        "depth",
        F.when(F.col("depth") == F.size("path"), F.col("n")).alias("n"),
    )
    return prefixes.groupBy("prefix", "depth").agg(F.sum("n").alias("value")).select(
        F.col("prefix").alias("path"),
        F.col("depth").cast("int").alias("depth"),
        F.element_at("prefix", -1).alias("name"),
        F.col("value").cast("long").alias("value"),
    )


def ticket_attributes() -> Column:
    """What the wide fact tells of a ticket itself, as the struct ``about``."""
    return F.struct(
        decode_codes(F.col("r.bill_status"), REPORT_STATUS).alias("report_status"),
        decode_codes(F.col("t.bill_status"), TREATMENT_STATUS).alias("treatment_status"),
        F.col("t.responsible_unit").alias("responsible_unit"),
        F.col("t.component").alias("component"),
        F.col("r.project").alias("project"),
        F.col("t.cause_l1").alias("cause_l1"),
        F.col("t.cause_l2").alias("cause_l2"),
    ).alias("about")


def wide_fact(stages: DataFrame) -> DataFrame:
    """The 38-column fact: ticket attributes, which ``stages`` carry in ``about``, and six columns per stage."""
    per_stage = []
    for s in STAGES:
        is_s = F.col("stage") == F.lit(s.name)
        for src, suffix in (
            ("start_at", "start"), ("due_at", "due"), ("end_at", "actual"),
            ("work_minutes", "minutes"), ("status", "status"), ("team", "team"),
        ):
            per_stage.append(F.max(F.when(is_s, F.col(src))).alias(f"{s.name}_{suffix}"))
    wide = stages.groupBy("ticket_no").agg(F.first("about").alias("about"), *per_stage)
    return wide.select("ticket_no", "about.*", *wide.columns[2:])


# --- jobs -------------------------------------------------------------------------------------


def ticket_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Reports paired with treatments by ticket number, unmatched documents of both sides kept."""
    t = Tables(spark, base)
    return pair_tickets(t.defect_reports, t.defect_treatments)


def split_cause_levels(spark: SparkSession, base: str) -> DataFrame:
    """Each treatment's failure cause split into a first and a second level."""
    l1, l2 = split_levels("cause")
    return Tables(spark, base).defect_treatments.select("id", l1.alias("cause_l1"), l2.alias("cause_l2"))


def inherit_root_process(spark: SparkSession, base: str) -> DataFrame:
    """Running workflow instance rows with their own process key, else their root's."""
    from ..operators.workflow import inherit_root_process as inherit

    return inherit(Tables(spark, base).flow_instances).select("id", "instance_id", "process_key")


def defect_workflow_instances(spark: SparkSession, base: str) -> DataFrame:
    """Distinct instances of the defect report and treatment flows, finished and running."""
    t = Tables(spark, base)
    return workflow_instances(t.flow_instances, t.defect_reports)


def ticket_milestones(spark: SparkSession, base: str) -> DataFrame:
    """Per ticket, the latest time of each workflow milestone over all its instances."""
    return ticket_milestones_of(DefectInputs.read(spark, base))


def work_calendar_days(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """The factory work calendar, by default from 2023-01-01 to 2025-03-31."""
    from datetime import date

    from ..operators.worktime import work_calendar

    return work_calendar(
        spark, Tables(spark, base).holiday_overrides, start or date(2023, 1, 1), end or date(2025, 3, 31)
    )


def treatment_deadlines(spark: SparkSession, base: str, budget_minutes: float = BUDGET_MINUTES) -> DataFrame:
    """Each treatment's deadline: ``budget_minutes`` of working time after its creation."""
    t = Tables(spark, base)
    cal = WorkCalendar(spark, t.holiday_overrides)
    return cal.with_deadline(t.defect_treatments.select("id", "created_at"), "created_at", budget_minutes, "due_at").select(
        "id", "due_at"
    )


def treatment_working_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Working minutes each treatment took from creation to acceptance."""
    t = Tables(spark, base)
    cal = WorkCalendar(spark, t.holiday_overrides)
    df = t.defect_treatments.select("id", "created_at", "audited_at")
    return cal.with_minutes_between(df, "created_at", "audited_at", "work_minutes").select("id", "work_minutes")


def response_sla(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whether each ticket's report was answered within two working hours of its latest submission."""
    inputs = DefectInputs.read(spark, base)
    reps = (
        inputs.reports.where(F.col("ticket_no").isNotNull())
        .groupBy("ticket_no")
        .agg(F.max("responded_at").alias("end_at"))
    )
    ms = ticket_milestones_of(inputs).select("ticket_no", F.col("report_submitted_at").alias("start_at"))
    rows = reps.join(ms, "ticket_no", "left")
    rows = with_sla(rows, WorkCalendar(spark, inputs.overrides), as_of)
    return rows.select("ticket_no", "start_at", "end_at", "due_at", "work_minutes", "status")


def stage_sla(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Start, deadline, end, working minutes and status of the five stages of each ticket."""
    inputs = DefectInputs.read(spark, base)
    rows = with_sla(stage_rows(ticket_frame(inputs)), WorkCalendar(spark, inputs.overrides), as_of)
    return rows.select("ticket_no", "stage", "start_at", "end_at", "due_at", "work_minutes", "status")


def stage_owners(spark: SparkSession, base: str) -> DataFrame:
    """The person and team responsible for each stage of each ticket."""
    return stage_owner_rows(DefectInputs.read(spark, base))


def stage_summary(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard cards per stage: open tickets, budget, and this month's mean working minutes."""
    inputs = DefectInputs.read(spark, base)
    rows = with_sla(stage_rows(ticket_frame(inputs)), WorkCalendar(spark, inputs.overrides), as_of)
    return summarise_stages(rows, as_of)


def on_time_by_team(
    spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, norm: float = ON_TIME_NORM
) -> DataFrame:
    """Per stage and team, this month's on-time and decided counts, with a pass flag per stage."""
    stages = sla_stages(DefectInputs.read(spark, base), as_of)
    return rate_teams(stages, as_of, norm).select("stage", "team", "ontime", "total", "trend", "overall_rate")


def defect_breakdowns(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """This month's tickets counted by component, by project and by responsible unit."""
    return breakdown_tickets(month_tickets(ticket_frame(DefectInputs.read(spark, base)), as_of))


def defect_cause_tree(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """This month's tickets in a count tree of failure causes."""
    return cause_tree(month_tickets(ticket_frame(DefectInputs.read(spark, base)), as_of))


def stage_minutes_percentiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of working minutes per stage, all finished stages."""
    inputs = DefectInputs.read(spark, base)
    rows = with_sla(stage_rows(ticket_frame(inputs)), WorkCalendar(spark, inputs.overrides), DEFAULT_AS_OF)
    q = F.percentile_approx("work_minutes", [0.5, 0.9], accuracy)
    return (
        rows.where(F.col("work_minutes").isNotNull())
        .groupBy("idx", "stage")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("stage", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def overdue_stages(stages: DataFrame, calendar: WorkCalendar, as_of: datetime) -> DataFrame:
    """Stages that started, have not ended and whose deadline lies before ``as_of``.

    ``overdue_minutes`` is the working time from the deadline to ``as_of``; ``is_open`` tells
    whether the stage's document still shows the stage's open status.
    """
    # For these rows greatest(due_at, as_of) is as_of; taking it per row keeps the calendar
    # lookup of the end instant an equi-join instead of a join on a constant.
    late = stages.where(
        F.col("start_at").isNotNull() & F.col("end_at").isNull() & (F.col("due_at") < ts_lit(as_of))
    ).withColumn("_as_of", F.greatest(F.col("due_at"), ts_lit(as_of)))
    late = calendar.with_minutes_between(late, "due_at", "_as_of", "overdue_minutes")
    return late.select(
        "team", "stage", "ticket_no", "owner_no", "start_at", "due_at", "overdue_minutes",
        F.coalesce(F.col("is_open"), F.lit(False)).alias("is_open"),
    )


def stage_overdue_worklist(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open handling stages already past their deadline at ``as_of``, with the responsible team.

    One row per ticket and stage; team leads filter on their team and sort by
    ``overdue_minutes``. The team is NULL when the owner is unknown to the person dimension.
    """
    inputs = DefectInputs.read(spark, base)
    stages = sla_stages(inputs, as_of)
    return overdue_stages(stages, WorkCalendar(spark, inputs.overrides), as_of)


def report_role_teams(spark: SparkSession, base: str) -> DataFrame:
    """Team and level-2 unit of each report's reporter, rectifier and responder."""
    t = Tables(spark, base)
    people = person_dimension(t.staff)
    roles = {"reporter": "reporter", "rectifier": "rectifier", "responder": "responder"}
    out = lookup_roles(t.defect_reports.select("id", *roles.values()), people, roles, {"team": "team", "org_l2": "unit"})
    return out.select(
        "id", "reporter_team", "reporter_unit", "rectifier_team", "rectifier_unit", "responder_team", "responder_unit"
    )


def json_documents(df: DataFrame, key: str = "id") -> DataFrame:
    """``(key, doc)``: one JSON object per row, times as epoch milliseconds, NULL members kept."""
    fields = []
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        fields.append((epoch_millis(c) if dtype.startswith("timestamp") else c).alias(name))
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(F.col(key), doc.alias("doc"))


def report_json_records(spark: SparkSession, base: str) -> DataFrame:
    """Each defect report as one JSON document."""
    return json_documents(Tables(spark, base).defect_reports)


def defect_sla_fact(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The wide defect SLA fact: ticket attributes and, per stage, start, due, actual, minutes, status, team."""
    inputs = DefectInputs.read(spark, base)
    rows = with_sla(stage_rows(ticket_frame(inputs), ticket_attributes()), WorkCalendar(spark, inputs.overrides), as_of)
    teams = person_dimension(inputs.staff).select(F.col("employee_no").alias("_owner"), "team")
    rows = rows.join(teams, rows["owner_no"] == teams["_owner"], "left").drop("_owner")
    return wide_fact(rows)


def published_report_documents(spark: SparkSession, base: str) -> DataFrame:
    """Publish each defect report as a JSON document; the collection is swapped in whole."""
    from ..sources.publish import publish_documents
    from ..sources.store import Warehouse

    warehouse = Warehouse(spark)
    publish_documents(warehouse, json_documents(Tables(spark, base).defect_reports), "defect_report_documents")
    return warehouse.read("pub", "defect_report_documents")


def defect_sla_publish(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whole defect analysis run: build and store the fact once, then publish every dataset from it.

    Returns one row per written table or collection with its row count.
    """
    from ..sources.publish import publish_all
    from ..sources.store import Warehouse

    inputs = DefectInputs.read(spark, base)
    warehouse = Warehouse(spark)
    calendar = WorkCalendar(spark, inputs.overrides)
    warehouse.replace(ticket_frame(inputs), "dwd", "defect_tickets")
    tickets = warehouse.read("dwd", "defect_tickets")
    rows = with_sla(stage_rows(tickets, ticket_attributes()), calendar, as_of)
    teams = person_dimension(inputs.staff).select(F.col("employee_no").alias("_owner"), "team")
    rows = rows.join(teams, rows["owner_no"] == teams["_owner"], "left").drop("_owner")
    warehouse.replace(rows, "dwd", "defect_sla_stages")
    stages = warehouse.read("dwd", "defect_sla_stages")
    fact_rows = warehouse.replace_counted(wide_fact(stages), "dwd", "defect_sla_fact")[1]
    fact = warehouse.read("dwd", "defect_sla_fact")

    cards = summarise_stages(stages, as_of).select(
        F.col("idx").alias("index"), F.col("stage").alias("title"), F.col("open_count").alias("value"),
        F.col("budget_minutes").alias("request_time"), F.col("avg_minutes").alias("average_time"),
    )
    rates = rate_teams(stages, as_of)
    team_rates = rates.groupBy(F.col("idx").alias("index"), F.col("stage").alias("title")).agg(
        F.first("trend").alias("trend"),
        F.first("overall_rate").alias("overall_rate"),
        F.sort_array(F.collect_list(F.struct(F.col("team").alias("name"), "ontime", "total"))).alias("group"),
    )
    month = month_tickets(tickets, as_of)
    published = {
        "defect_stage_cards": cards,
        "defect_team_rates": team_rates,
        "defect_breakdowns": breakdown_tickets(month),
        "defect_cause_tree": cause_tree(month),
        "defect_detail": json_documents(fact, key="ticket_no"),
    }
    out = [("dwd.defect_sla_fact", fact_rows)] + publish_all(warehouse, published)
    warehouse.stamp_freshness("defect_sla")
    return spark.createDataFrame(out, "dataset string, rows long")
