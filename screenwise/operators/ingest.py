"""Validated ingest, bulk correction and audit rows, one table per batch.

Each operator takes the store and the raw submissions and returns frames: the
outcome of every submission, the rows to store (or the next version of a
table), the rejects with their reason, and the audit rows.  Nothing here
writes; :mod:`screenwise.plans.ingest_jobs` writes the frames.

Submissions are handled in ``seq`` order: new ids continue after the highest
existing id in that order, and "earlier" always means a smaller ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.functions.expressions import age_at, ellipsize, live, normalize_ip, to_status
from screenwise.operators.ids import assign_ids, max_id
from screenwise.sources import submissions as sb
from screenwise.sources.tables import Tables

ACCEPTED, REJECTED = "accepted", "rejected"

# Audit field caps (characters).
AUDIT_CAPS = {"action": 50, "entity": 100, "entity_id": 100, "ip_address": 45, "user_agent": 500}

# Audit action of each submission kind that changes data.
AUDIT_ACTIONS = {
    "client": "CLIENT_REGISTERED",
    "visit": "FIELD_FINDINGS_SAVED",
    "lab": "LAB_FINDINGS_SAVED",
    "oncology": "ONCOLOGY_FINDINGS_SAVED",
    "visit_patch": "FIELD_FINDINGS_UPDATED",
    "lab_patch": "LAB_FINDINGS_UPDATED",
    "oncology_patch": "ONCOLOGY_FINDINGS_UPDATED",
    "visit_delete": "FIELD_FINDINGS_DELETED",
}

OUTCOME_COLUMNS = ("seq", "outcome", "reason", "new_id")


@dataclass
class IngestResult:
    """Frames produced by one ingest step."""

    outcomes: DataFrame
    table: str | None = None
    rows: DataFrame | None = None          # rows to append to ``table``
    version: DataFrame | None = None       # or the whole next version of ``table``
    rejects: DataFrame | None = None
    audit: DataFrame | None = None
    extra: dict = dc_field(default_factory=dict)


def first_reason(checks) -> Column:
    """The reason of the first failing check, null when all pass."""
    expr = None
    for cond, reason in checks:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr


def _all(conds) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _outcomes(df: DataFrame, id_col: str | None = "new_id") -> DataFrame:
    out = df.select("seq", F.when(F.col("reason").isNull(), ACCEPTED).otherwise(REJECTED)
                    .alias("outcome"), "reason",
                    (F.col(id_col) if id_col else F.lit(None).cast("bigint")).alias("new_id"))
    return out


def rejects_of(df: DataFrame) -> DataFrame:
    """Rejected submissions as received, with their reason."""
    return df.where(F.col("reason").isNotNull()).select(
        "seq", "received_at", "kind", "user_id", "target_id", "ip_address", "user_agent",
        "body", "reason")


def audit_rows(changes: DataFrame, db: Tables | None, action: Column, entity: Column,
               entity_id: Column, new_values: Column, user_id: Column) -> DataFrame:
    """One audit row per change, ids after the trail's highest id in ``seq`` order.

    Fields are capped (longer text keeps cap-3 characters and '...'),
    loopback addresses are normalised and old values are always null.
    """
    rows = changes.select(
        "seq", user_id.alias("user_id"),
        ellipsize(action, AUDIT_CAPS["action"]).alias("action"),
        ellipsize(entity, AUDIT_CAPS["entity"]).alias("entity"),
        ellipsize(entity_id, AUDIT_CAPS["entity_id"]).alias("entity_id"),
        F.lit(None).cast("string").alias("old_values"),
        new_values.alias("new_values"),
        ellipsize(normalize_ip(F.col("ip_address")), AUDIT_CAPS["ip_address"]).alias("ip_address"),
        ellipsize(F.col("user_agent"), AUDIT_CAPS["user_agent"]).alias("user_agent"),
        F.col("received_at").alias("timestamp"))
    start = max_id(db.audit_logs) if db is not None and db.has("audit_logs") else F.lit(0)
    rows = assign_ids(rows, "seq", start, "id")
    return rows.select("id", "user_id", "action", "entity", "entity_id", "old_values",
                       "new_values", "ip_address", "user_agent", "timestamp", "seq")


def _new_row_envelope(received: Column) -> list[Column]:
    return [received.alias("posted_on"), received.alias("updated_on"),
            F.lit(False).alias("pinned"), F.lit(True).alias("status"),
            F.lit(False).alias("deleted"), F.lit(False).alias("synced"),
            F.lit(None).cast("timestamp_ntz").alias("synced_at")]


def conform_to(df: DataFrame, target: DataFrame) -> DataFrame:
    """Select ``target``'s columns in order, cast to its types (missing ones null)."""
    cols = []
    for f in target.schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _one_or_default(c: Column, default: int = 1) -> Column:
    """Null, absent, non-numeric or 0 becomes ``default``."""
    v = sb.cast_text(c, "bigint")
    return F.when(v.isNull() | (v == 0), F.lit(default)).otherwise(v)


# ---------------------------------------------------------------- persons

_REQUIRED_PERSON_FIELDS = ("IDNumber", "FirstName", "LastName", "DateOfBirth", "PhoneNumber")


def register_persons(db: Tables, subs: DataFrame | None = None) -> IngestResult:
    """Validate and register new persons from 'client' submissions.

    Rejected: 'bad_json'; 'missing_fields' (ID number, names, birth date or
    phone absent, null or empty); 'duplicate' when the ID number or phone
    equals that of any stored person (deleted ones included) or of an earlier
    accepted submission.  Rejected rows block nothing, so the in-batch rule is
    sequential; it is resolved in rounds: a candidate that comes first on both
    of its keys among the undecided is accepted, and the later candidates
    sharing one of its keys are rejected.  Each round checkpoints its
    survivors; the number of rounds is the length of the longest chain of
    conflicting submissions, not the batch size.
    """
    subs = db.submissions if subs is None else subs
    s = sb.parsed(subs, "client")
    s = s.withColumn("idn", sb.field("IDNumber")).withColumn("phone", sb.field("PhoneNumber"))
    persons = db.persons
    known_idn = persons.select(F.col("id_number").alias("idn")).where(F.col("idn").isNotNull()) \
        .distinct().withColumn("_known_idn", F.lit(True))
    known_phone = persons.select(F.col("phone_number").alias("phone")) \
        .where(F.col("phone").isNotNull()).distinct().withColumn("_known_phone", F.lit(True))
    s = s.join(known_idn, "idn", "left").join(known_phone, "phone", "left")
    return registered(db, s, F.col("_known_idn") | F.col("_known_phone"))


def registered(db: Tables, s: DataFrame, known: Column) -> IngestResult:
    """Judge parsed registrations with ``idn`` and ``phone``, and build the rows of accepted ones.

    ``known`` tells whether a stored person has one of the two keys.
    """
    persons = db.persons
    reason = first_reason([
        (F.col("m").isNull(), "bad_json"),
        (~_all([sb.filled(n) for n in _REQUIRED_PERSON_FIELDS]), "missing_fields"),
        (known, "duplicate"),
    ])
    s = s.withColumn("reason", reason).checkpoint(eager=True)
    candidates = s.where(F.col("reason").isNull()).select("seq", "idn", "phone")
    accepted_seqs = _first_on_both_keys(candidates)
    s = (s.join(accepted_seqs.withColumn("_acc", F.lit(True)), "seq", "left")
         .withColumn("reason", F.when(F.col("reason").isNull() & F.col("_acc").isNull(),
                                      F.lit("duplicate")).otherwise(F.col("reason"))))
    accepted = s.where(F.col("reason").isNull())
    accepted = assign_ids(accepted, "seq", max_id(persons), "new_id")
    first, last = sb.field("FirstName"), sb.field("LastName")
    rows = accepted.select(
        F.col("new_id").alias("id"), _one_or_default(sb.field("UserId")).alias("user_id"),
        F.col("idn").alias("id_number"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
        first.alias("first_name"), last.alias("last_name"), F.col("phone").alias("phone_number"),
        _one_or_default(sb.field("GenderId")).alias("gender_id"),
        _one_or_default(sb.field("CategoryId")).alias("category_id"),
        _one_or_default(sb.field("StationId")).alias("station_id"),
        sb.field("DateOfBirth").try_cast("date").alias("date_of_birth"),
        *_new_row_envelope(F.col("received_at")), "seq")
    audit_src = accepted.select("*", _one_or_default(sb.field("UserId")).alias("_uid"))
    audit = audit_rows(
        audit_src, db, F.lit(AUDIT_ACTIONS["client"]), F.lit(sb.AUDIT_ENTITY["persons"]),
        F.col("new_id").cast("string"),
        F.to_json(F.struct(sb.field("IDNumber").alias("IDNumber"),
                           sb.field("FirstName").alias("FirstName"),
                           sb.field("LastName").alias("LastName"),
                           sb.field("PhoneNumber").alias("PhoneNumber")),
                  {"ignoreNullFields": "false"}),
        F.col("_uid"))
    outcomes = _outcomes(s.join(accepted.select("seq", "new_id"), "seq", "left"))
    return IngestResult(outcomes=outcomes, table="persons",
                        rows=conform_to(rows, persons), rejects=rejects_of(s), audit=audit)


def _first_on_both_keys(candidates: DataFrame) -> DataFrame:
    """Seqs accepted under "no earlier accepted row shares either key".

    Per round: a row whose seq is the smallest of its ID-number group and of
    its phone group among the undecided rows is accepted; undecided rows that
    share a key with an accepted row are rejected.  The smallest undecided seq
    is always accepted, so every round makes progress.  Group minima come from
    aggregates (map-side combined), so a heavily repeated key is cheap.
    """
    undecided = candidates.checkpoint(eager=True)
    accepted_parts = []
    while not undecided.isEmpty():
        by_idn = undecided.groupBy("idn").agg(F.min("seq").alias("_min_idn"))
        by_phone = undecided.groupBy("phone").agg(F.min("seq").alias("_min_phone"))
        marked = undecided.join(by_idn, "idn").join(by_phone, "phone")
        winners = marked.where((F.col("seq") == F.col("_min_idn"))
                               & (F.col("seq") == F.col("_min_phone"))).select("seq", "idn",
                                                                              "phone")
        winners = winners.checkpoint(eager=True)
        accepted_parts.append(winners.select("seq"))
        rest = undecided.join(winners.select("seq"), "seq", "left_anti")
        rest = rest.join(winners.select("idn"), "idn", "left_anti")
        rest = rest.join(winners.select("phone"), "phone", "left_anti")
        undecided = rest.checkpoint(eager=True)
    if not accepted_parts:
        return candidates.select("seq").limit(0)
    out = accepted_parts[0]
    for p in accepted_parts[1:]:
        out = out.unionByName(p)
    return out


def append_persons_unchecked(db: Tables, subs: DataFrame | None = None) -> IngestResult:
    """Append persons from 'client' bodies as given, without checks (bad JSON rejected)."""
    subs = db.submissions if subs is None else subs
    s = sb.parsed(subs, "client").withColumn(
        "reason", F.when(F.col("m").isNull(), F.lit("bad_json")))
    accepted = assign_ids(s.where(F.col("reason").isNull()), "seq", max_id(db.persons), "new_id")
    phone = sb.field("PhoneNumber")
    rows = accepted.select(
        F.col("new_id").alias("id"), sb.cast_text(sb.field("UserId"), "bigint").alias("user_id"),
        sb.field("IDNumber").alias("id_number"), sb.field("FullName").alias("full_name"),
        sb.field("FirstName").alias("first_name"), sb.field("LastName").alias("last_name"),
        F.when(phone != "", phone).alias("phone_number"),
        sb.cast_text(sb.field("GenderId"), "bigint").alias("gender_id"),
        sb.cast_text(sb.field("CategoryId"), "bigint").alias("category_id"),
        sb.cast_text(sb.field("StationId"), "bigint").alias("station_id"),
        F.lit(None).cast("date").alias("date_of_birth"),
        *_new_row_envelope(F.col("received_at")))
    outcomes = _outcomes(s.join(accepted.select("seq", "new_id"), "seq", "left"))
    return IngestResult(outcomes=outcomes, table="persons", rows=conform_to(rows, db.persons),
                        rejects=rejects_of(s))


def replace_persons(db: Tables, subs: DataFrame | None = None) -> IngestResult:
    """Overwrite attributes and status of live persons from 'client_update' submissions.

    Absent attributes, and ids that are no whole number, become null; status is true when absent or true, 1,
    '1' or 'true', false otherwise.  The latest accepted update per person wins.
    """
    subs = db.submissions if subs is None else subs
    s = sb.parsed(subs, "client_update")
    live_ids = db.persons.where(live()).select(F.col("id").alias("target_id")).distinct() \
        .withColumn("_live", F.lit(True))
    s = s.join(live_ids, "target_id", "left")
    s = s.withColumn("reason", first_reason([(F.col("_live").isNull(), "not_found"),
                                              (F.col("m").isNull(), "bad_json")]))
    acc = s.where(F.col("reason").isNull())
    latest = acc.groupBy("target_id").agg(F.max("seq").alias("seq"))
    upd = acc.join(latest, ["target_id", "seq"]).select(
        F.col("target_id").alias("id"),
        *[sb.field(k).alias(f"_new_{sb.PERSON_FIELDS[k][0]}") for k in (
            "IDNumber", "FullName", "FirstName", "LastName", "PhoneNumber")],
        *[sb.whole_number(sb.field(k)).alias(f"_new_{sb.PERSON_FIELDS[k][0]}") for k in (
            "GenderId", "CategoryId", "StationId")],
        to_status(sb.field("Status"), sb.present("Status")).alias("_new_status"),
        F.col("received_at").alias("_new_updated_on"), F.lit(True).alias("_hit"))
    version = _overlay(db.persons, upd, ["id_number", "full_name", "first_name", "last_name",
                                         "gender_id", "phone_number", "category_id",
                                         "station_id", "status", "updated_on"])
    return IngestResult(outcomes=_outcomes(s, None), table="persons", version=version,
                        rejects=rejects_of(s), extra={"accepted": acc})


def _overlay(table: DataFrame, updates: DataFrame, columns, key: str = "id") -> DataFrame:
    """Next version of ``table``: matched rows take ``_new_<col>`` for ``columns``."""
    joined = table.join(updates, key, "left")
    cols = []
    for f in table.schema.fields:
        if f.name in columns:
            cols.append(F.when(F.col("_hit"), F.col(f"_new_{f.name}").cast(f.dataType))
                        .otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return joined.select(*cols)


def soft_delete_persons(db: Tables, subs: DataFrame | None = None) -> IngestResult:
    """Mark targeted persons deleted; timestamps and their facts stay as they are."""
    subs = db.submissions if subs is None else subs
    targets = subs.where(F.col("kind") == "client_delete").select(
        F.col("target_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    hits = targets.withColumn("_hit", F.lit(True)).withColumn("_new_deleted", F.lit(True))
    version = _overlay(db.persons, hits, ["deleted"])
    affected = db.persons.join(targets, "id", "left_semi").select(
        F.col("id").alias("person_id"), F.lit(True).alias("deleted"), "updated_on")
    return IngestResult(outcomes=affected, table="persons", version=version)


# ---------------------------------------------------------------- facts

_FACT_SPECS = {
    "visit": ("visits", sb.VISIT_MEASURES),
    "lab": ("lab_findings", sb.LAB_MEASURES),
    "oncology": ("oncology_findings", sb.ONCOLOGY_MEASURES),
}


def live_visit_clients(db: Tables) -> DataFrame:
    """Distinct client ids with a live visit in the store."""
    return (db.visits.where(live()).select("client_id").where(F.col("client_id").isNotNull())
            .distinct())


def ingest_facts(db: Tables, kind: str, subs: DataFrame | None = None,
                 gate_visits: DataFrame | None = None, start_after=None,
                 person_lifetimes: DataFrame | None = None, by_seq: bool = False,
                 snapshots: DataFrame | None = None,
                 passed: DataFrame | None = None) -> IngestResult:
    """Validate and store 'visit', 'lab' or 'oncology' submissions.

    Visits need a live person (status unchecked); lab and oncology records
    need a live visit of that person in ``db.visits`` or, when given, an
    accepted visit in ``gate_visits`` (client_id, seq) from an earlier
    submission.  Any measurement or label id present but not numeric is
    'bad_value'.  Visits copy gender and category from the person and
    compute the age at receipt (null or 0 means 40); flags default to false
    and the user to 1.  New ids follow ``start_after`` (default: the
    table's highest id), one by one or, with ``by_seq``, by the submission's
    number.  ``person_lifetimes`` (id, _valid_from,
    _deleted_from) limits a person to the submissions between their
    registration and their deletion in the same log; ``snapshots`` (seq,
    gender_id, category_id) holds what submissions copy from a person whom
    the log changed before; ``passed`` (seq) names the lab or oncology
    submissions whose person had a live visit at the time.
    """
    table, measures = _FACT_SPECS[kind]
    subs = db.submissions if subs is None else subs
    s = sb.parsed(subs, kind).withColumn("_client", sb.whole_number(sb.field("ClientId")))
    persons = db.persons.select(F.col("id").alias("_client"), "gender_id", "category_id",
                                "date_of_birth", "deleted")
    s = s.join(persons, "_client", "left")
    alive = F.coalesce(F.col("deleted") == F.lit(False), F.lit(False))
    if person_lifetimes is not None:
        s = s.join(person_lifetimes.select(F.col("id").alias("_client"), "_valid_from",
                                           "_deleted_from"), "_client", "left")
        alive = (alive & F.coalesce(F.col("_valid_from") < F.col("seq"), F.lit(True))
                 & F.coalesce(F.col("_deleted_from") > F.col("seq"), F.lit(True)))
    if snapshots is not None:
        then = snapshots.select("seq", F.struct("gender_id", "category_id").alias("_then"))
        s = s.join(then, "seq", "left")
        for c in ("gender_id", "category_id"):
            s = s.withColumn(c, F.when(F.col("_then").isNotNull(), F.col(f"_then.{c}"))
                             .otherwise(F.col(c)))
    if kind == "visit":
        gate = (F.col("_client").isNull() | ~alive, "unknown_client")
    elif passed is not None:
        s = s.join(passed.select("seq", F.lit(True).alias("_seen")), "seq", "left")
        gate = (F.col("_client").isNull() | F.col("_seen").isNull(), "no_field_findings")
    else:
        clients = live_visit_clients(db).select(F.col("client_id").alias("_client")) \
            .withColumn("_seen", F.lit(True))
        s = s.join(clients, "_client", "left")
        seen = F.col("_seen").isNotNull()
        if gate_visits is not None:
            first = gate_visits.groupBy(F.col("client_id").alias("_client")).agg(
                F.min("seq").alias("_first_visit_seq"))
            s = s.join(first, "_client", "left")
            seen = seen | F.coalesce(F.col("_first_visit_seq") < F.col("seq"), F.lit(False))
        gate = (F.col("_client").isNull() | ~seen, "no_field_findings")
    bad = None
    for key in measures:
        c = sb.not_numeric(sb.field(key))
        bad = c if bad is None else bad | c
    s = s.withColumn("reason", first_reason([(F.col("m").isNull(), "bad_json"), gate,
                                              (bad, "bad_value")]))
    # Decided once: the outcomes, rejects, stored rows and audit rows all read it.
    s = s.checkpoint(eager=True)
    if start_after is None:
        start_after = max_id(db.table(table))
    accepted = s.where(F.col("reason").isNull())
    if by_seq:
        accepted = accepted.withColumn("new_id", F.coalesce(start_after, F.lit(0)) + F.col("seq"))
    else:
        accepted = assign_ids(accepted, "seq", start_after, "new_id")
    cols = [F.col("new_id").alias("id"), F.col("_client").alias("client_id"),
            "gender_id", "category_id",
            sb.cast_text(sb.field("StationId"), "bigint").alias("station_id"),
            F.coalesce(F.col("user_id"), F.lit(1)).cast("bigint").alias("user_id")]
    cols += [sb.cast_text(sb.field(k), t).alias(c) for k, (c, t) in measures.items()
             if c != "age"]
    if kind == "visit":
        age = age_at("date_of_birth", F.to_date("received_at"))
        cols.append(F.when(age.isNull() | (age == 0), F.lit(40)).otherwise(age)
                    .cast("smallint").alias("age"))
        cols += [F.coalesce(sb.cast_text(sb.field(k), "boolean"), F.lit(False)).alias(c)
                 for k, (c, _) in sb.VISIT_FLAGS.items()]
    rows = accepted.select(*cols, *_new_row_envelope(F.col("received_at")), "seq")
    payload_fields = [F.col("client_id").alias("ClientId"), F.col("station_id").alias("StationId")]
    if kind == "visit":
        payload_fields.append(F.col("age").alias("Age"))
    payload = F.to_json(F.struct(*payload_fields), {"ignoreNullFields": "false"})
    audit_src = rows.join(accepted.select("seq", "ip_address", "user_agent", "received_at"), "seq")
    audit = audit_rows(audit_src, db, F.lit(AUDIT_ACTIONS[kind]),
                       F.lit(sb.AUDIT_ENTITY[table]), F.col("id").cast("string"), payload,
                       F.col("user_id"))
    outcomes = _outcomes(s.join(accepted.select("seq", "new_id"), "seq", "left"))
    return IngestResult(outcomes=outcomes, table=table, rows=conform_to(rows, db.table(table)),
                        rejects=rejects_of(s), audit=audit, extra={"accepted": rows})


def ingest_visits(db: Tables, subs: DataFrame | None = None) -> IngestResult:
    return ingest_facts(db, "visit", subs)


def ingest_lab_findings(db: Tables, subs: DataFrame | None = None) -> IngestResult:
    return ingest_facts(db, "lab", subs)


def ingest_oncology_findings(db: Tables, subs: DataFrame | None = None) -> IngestResult:
    return ingest_facts(db, "oncology", subs)


def judged_patches(db: Tables, kind: str, subs: DataFrame,
                   created: DataFrame | None = None) -> DataFrame:
    """Patches of one kind with their parsed body ``m`` and ``reason`` (null when accepted).

    ``created`` (id, _valid_from) names rows that the same log stored, which
    only later patches can find.
    """
    table = sb.PATCH_KINDS[kind]
    fields = sb.PATCH_FIELDS[table]
    s = sb.parsed(subs, kind)
    live_ids = db.table(table).where(live()).select(F.col("id").alias("target_id")).distinct() \
        .withColumn("_live", F.lit(True))
    s = s.join(live_ids, "target_id", "left")
    if created is not None:
        s = s.join(created.select(F.col("id").alias("target_id"), "_valid_from"), "target_id", "left")
        exists = F.coalesce(F.col("_valid_from") < F.col("seq"), F.lit(True))
        s = s.withColumn("_live", F.when(F.col("_live") & exists, F.lit(True)))
    known = F.array(*[F.lit(k) for k in fields])
    unknown = F.size(F.array_except(F.map_keys(_patch_values()), known)) > 0
    bad = None
    for k, (_, t) in fields.items():
        c = sb.bad_value(sb.field(k), t)
        bad = c if bad is None else bad | c
    return s.withColumn("reason", first_reason([
        (F.col("_live").isNull(), "not_found"), (F.col("m").isNull(), "bad_json"),
        (unknown, "unknown_column"), (bad, "bad_value")]))


def _patch_values() -> Column:
    """The body's entries that may change a row."""
    return F.map_filter("m", lambda k, v: ~k.isin(*sb.PATCH_IGNORED_KEYS))


def latest_values(accepted: DataFrame, table: str) -> DataFrame:
    """One row per patched ``id``: the latest value of each key, and the latest receipt time."""
    fields = sb.PATCH_FIELDS[table]
    entries = accepted.select("target_id", "seq", F.explode(_patch_values()).alias("key", "value"))
    latest = entries.groupBy("target_id", "key").agg(
        F.max_by(F.struct("value"), "seq").alias("v"))
    wide = latest.groupBy("target_id").pivot("key", list(fields)).agg(F.first("v"))
    wide = wide.select("target_id", *[F.col(f"`{k}`").alias(f"_p_{k}") for k in fields])
    stamp = accepted.groupBy("target_id").agg(F.max_by("received_at", "seq").alias("_stamp"))
    return stamp.join(wide, "target_id", "left").withColumnRenamed("target_id", "id")


def patched(rows: DataFrame, values: DataFrame, table: str) -> DataFrame:
    """``rows`` of a fact table with the ``latest_values`` of their ids."""
    joined = rows.join(values.withColumn("_hit", F.lit(True)), "id", "left")
    by_column = {c: (k, t) for k, (c, t) in sb.PATCH_FIELDS[table].items()}
    cols = []
    for f in rows.schema.fields:
        if f.name == "updated_on":
            cols.append(F.when(F.col("_hit"), F.col("_stamp")).otherwise(F.col(f.name))
                        .alias(f.name))
        elif f.name in by_column and by_column[f.name][0] not in sb.PATCH_IGNORED_KEYS:
            k, t = by_column[f.name]
            new = sb.cast_text(F.col(f"_p_{k}").getField("value"), t).cast(f.dataType)
            cols.append(F.when(F.col(f"_p_{k}").isNotNull(), new).otherwise(F.col(f.name))
                        .alias(f.name))
        else:
            cols.append(F.col(f.name))
    return joined.select(*cols)


def patch_audit(accepted: DataFrame, db: Tables, kind: str) -> DataFrame:
    """Audit rows of accepted patches, with the values that they set."""
    return audit_rows(
        accepted, db, F.lit(AUDIT_ACTIONS[kind]), F.lit(sb.AUDIT_ENTITY[sb.PATCH_KINDS[kind]]),
        F.col("target_id").cast("string"), F.to_json(_patch_values()),
        F.coalesce(F.col("user_id"), F.lit(1)))


def apply_fact_patches(db: Tables, subs: DataFrame | None = None) -> dict[str, IngestResult]:
    """Partial updates of live fact rows from '*_patch' submissions.

    Rejected: 'not_found' (no live row with the target id), 'bad_json',
    'unknown_column' (a key that names no column of the target), 'bad_value'
    (a value that does not cast).  Id and ClientId are ignored.  Accepted
    patches are applied in seq order: each key takes its latest accepted
    value (an explicit null clears it), absent keys keep theirs, and
    updated_on becomes the receipt time of the latest accepted patch.  The
    patches are exploded to (target, column, value) rows, reduced to the
    latest per (target, column) and pivoted back, so one join applies them.
    """
    subs = db.submissions if subs is None else subs
    out = {}
    for kind, table in sb.PATCH_KINDS.items():
        s = judged_patches(db, kind, subs).checkpoint(eager=True)
        acc = s.where(F.col("reason").isNull())
        out[table] = IngestResult(
            outcomes=_outcomes(s, None).drop("new_id"), table=table,
            version=patched(db.table(table), latest_values(acc, table), table),
            rejects=rejects_of(s), audit=patch_audit(acc, db, kind), extra={"accepted": acc})
    return out


def soft_delete_visits(db: Tables, subs: DataFrame | None = None) -> IngestResult:
    """Mark targeted visits deleted and stamp the latest accepted delete time.

    A target matching no visit id is 'not_found'; deleting an already deleted
    visit is accepted.
    """
    subs = db.submissions if subs is None else subs
    s = subs.where(F.col("kind") == "visit_delete")
    ids = db.visits.select(F.col("id").alias("target_id")).distinct() \
        .withColumn("_known", F.lit(True))
    s = s.join(ids, "target_id", "left")
    s = s.withColumn("reason", F.when(F.col("_known").isNull(), F.lit("not_found")))
    acc = s.where(F.col("reason").isNull())
    return IngestResult(outcomes=_outcomes(s, None), table="visits",
                        version=marked_deleted(db.visits, acc), rejects=rejects_of(s),
                        audit=deletion_audit(acc, db),
                        extra={"targets": acc.select(F.col("target_id").alias("id")).distinct(),
                               "accepted": acc})


def marked_deleted(visits: DataFrame, accepted: DataFrame) -> DataFrame:
    """``visits`` with the targets of accepted deletions marked, at the latest time of receipt."""
    stamp = accepted.groupBy(F.col("target_id").alias("id")).agg(
        F.max("received_at").alias("_new_updated_on")).withColumn("_hit", F.lit(True)) \
        .withColumn("_new_deleted", F.lit(True))
    return _overlay(visits, stamp, ["deleted", "updated_on"])


def deletion_audit(accepted: DataFrame, db: Tables) -> DataFrame:
    """Audit rows of accepted visit deletions."""
    return audit_rows(accepted, db, F.lit(AUDIT_ACTIONS["visit_delete"]),
                      F.lit(sb.AUDIT_ENTITY["visits"]), F.col("target_id").cast("string"),
                      F.lit(None).cast("string"), F.coalesce(F.col("user_id"), F.lit(1)))


# ---------------------------------------------------------------- audit of raw changes

def audit_entries(db: Tables, subs: DataFrame | None = None) -> DataFrame:
    """One audit row per parseable data-entry submission, before any validation."""
    subs = db.submissions if subs is None else subs
    s = sb.parsed(subs, list(AUDIT_ACTIONS)).where(F.col("m").isNotNull())
    action = F.create_map(*[x for k, a in AUDIT_ACTIONS.items() for x in (F.lit(k), F.lit(a))])
    return s.select(
        "seq", F.coalesce(F.col("user_id"), F.lit(1)).cast("bigint").alias("user_id"),
        ellipsize(action[F.col("kind")], AUDIT_CAPS["action"]).alias("action"),
        F.lit(None).cast("string").alias("old_values"),
        ellipsize(normalize_ip(F.col("ip_address")), AUDIT_CAPS["ip_address"]).alias("ip_address"),
        ellipsize(F.col("user_agent"), AUDIT_CAPS["user_agent"]).alias("user_agent"),
        F.col("received_at").alias("timestamp"))


def ingest_in_order(db: Tables, subs: DataFrame | None = None) -> dict[str, IngestResult]:
    """Visits, lab and oncology submissions of one batch, handled in seq order.

    Visits depend only on the persons table; a lab or oncology record also
    passes its gate with a visit accepted from an earlier submission of the
    same batch.
    """
    subs = db.submissions if subs is None else subs
    visits = ingest_facts(db, "visit", subs)
    gate = visits.extra["accepted"].select("client_id", "seq")
    return {"visits": visits,
            "lab_findings": ingest_facts(db, "lab", subs, gate_visits=gate),
            "oncology_findings": ingest_facts(db, "oncology", subs, gate_visits=gate)}
