"""Account jobs over the request log: registrations, logins, deletions.

Registrations and deletions of one email (ignoring case) depend on each other
in arrival order. Per email the live accounts form a queue (stored accounts by
id, then new ones in arrival order): a registration is accepted only when the
queue is empty, and a deletion removes the front. With ``k`` stored accounts
the first ``k`` deletions always succeed; afterwards at most one account is
live and the state before a request is set by the request just before it
(a registration leaves one account, a deletion none). That makes every verdict
a function of a running delete count and the previous request. Both are carried
from one range of the log to the next, so an email with a long history is spread
over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.functions.common import epoch_micros, left_join_present, with_totals
from marketlane.functions.jsonbody import parse_body, string_field
from marketlane.functions.ordering import in_ranges, number_rows, running, within_key_rank
from marketlane.functions.text import EMAIL_PATTERN, sha256_hex, strip_space
from marketlane.session import fixed

MISSING_AUTH = "Missing Authorization Header"
REGISTER_ACTIONS = {"register_customer": "customer", "register_courier": "courier"}
ACCOUNT_ACTIONS = (*REGISTER_ACTIONS, "delete")
REGISTRATION_FIELDS = ("forename", "surname", "email", "password")

# Python's re treats \b and \w as Unicode-aware; (?U) makes Java's regex do the same.
_EMAIL = "(?U)" + EMAIL_PATTERN


def _missing(value: Column) -> Column:
    return value.isNull() | (value == "")


def email_invalid(email: Column) -> Column:
    return (F.length(email) > 256) | ~email.rlike(_EMAIL)


def registration_requests(requests: DataFrame) -> DataFrame:
    """Registration requests with typed body fields and their static verdict.

    ``error`` covers the rules that need no other request: missing fields,
    email shape and password length. The password never leaves this frame;
    only its digest does.
    """
    # Parse once into a column; the field reads below then share it.
    requests = requests.withColumn("_v", parse_body(F.col("body")))
    body = F.col("_v")
    fields = {f: string_field(body, f) for f in REGISTRATION_FIELDS}
    error = F.when(F.lit(False), F.lit(None).cast("string"))
    for f in REGISTRATION_FIELDS:
        error = error.when(_missing(fields[f]), F.lit(f"Field {f} is missing."))
    error = error.when(email_invalid(fields["email"]), "Invalid email.").when(
        (F.length(fields["password"]) < 8) | (F.length(fields["password"]) > 256), "Invalid password."
    )
    role = F.element_at(F.create_map(*[F.lit(x) for kv in REGISTER_ACTIONS.items() for x in kv]), F.col("action"))
    return requests.select(
        "seq",
        "ts",
        "action",
        role.alias("role"),
        fields["forename"].alias("forename"),
        fields["surname"].alias("surname"),
        fields["email"].alias("email"),
        sha256_hex(fields["password"]).alias("password_digest"),
        error.alias("error"),
    )


def deletion_requests(requests: DataFrame) -> DataFrame:
    """Deletion requests: the caller's email claim and the static verdict."""
    return requests.select(
        "seq",
        "ts",
        "action",
        F.col("email"),
        F.when(F.col("email").isNull(), MISSING_AUTH).alias("error"),
    )


def _accepted(kind: Column, deletes_before: Column, stored: Column, previous_kind: Column) -> Column:
    draining = deletes_before < stored
    return F.when(
        kind == "register", ~draining & (previous_kind.isNull() | (previous_kind == "delete"))
    ).otherwise(draining | F.coalesce(previous_kind == "register", F.lit(False)))


def _judged(live: DataFrame) -> DataFrame:
    """Verdicts on requests without an error of their own (``seq, kind, key, k`` stored accounts of the email).

    An accepted request also gets its place: a registration in the email's
    queue of accounts, a deletion among the email's deletions.
    """
    kind = F.col("kind")
    seen = running(
        in_ranges(live, ["key", "seq"]), ["key"], ["seq"],
        sums={"_deletes": (kind == "delete").cast("long")}, maxima={"_previous": F.struct("seq", "kind")},
    )
    judged = seen.withColumn("_ok", _accepted(kind, F.col("_deletes"), F.col("k"), F.col("_previous.kind")))
    registered, deleted = F.col("_ok") & (kind == "register"), F.col("_ok") & (kind == "delete")
    counted = running(
        judged, ["key"], ["seq"], sums={"_registered": registered.cast("long"), "_deleted": deleted.cast("long")}
    )
    return counted.select(
        "seq", "kind", "key",
        F.when(~F.col("_ok"), F.when(kind == "register", "Email already exists.").otherwise("Unknown user.")).alias("error"),
        F.when(registered, F.col("k") + F.col("_registered") + 1).alias("queue_rank"),
        F.when(deleted, F.col("_deleted") + 1).alias("delete_rank"),
    )


def _stored_queue(accounts: DataFrame) -> DataFrame:
    """Stored accounts (``id, key``) with their place in the email's queue."""
    return within_key_rank(accounts.select("id", F.lower("email").alias("key")), ["key"], ["id"], "queue_rank")


def _replay(registrations: DataFrame | None, deletions: DataFrame | None, accounts: DataFrame) -> DataFrame:
    """Judge registrations and deletions together, per lower-cased email, in seq order.

    Returns ``seq, kind, key, error, queue_rank, delete_rank`` for every request.
    """
    kinds = {"register": registrations, "delete": deletions}
    requests = reduce(
        DataFrame.unionByName,
        [
            df.select("seq", F.lit(kind).alias("kind"), F.lower("email").alias("key"), "error")
            for kind, df in kinds.items()
            if df is not None
        ],
    )
    stored = accounts.groupBy(F.lower("email").alias("key")).agg(F.count(F.lit(1)).alias("k"))
    live = requests.filter(F.col("error").isNull()).drop("error").join(stored, "key", "left").fillna(0, ["k"])
    failed = requests.filter(F.col("error").isNotNull())
    # Verdicts feed both the numbering of new accounts and the outputs.
    return fixed(_judged(live).unionByName(failed, allowMissingColumns=True))


def _numbered_registrations(verdicts: DataFrame, registrations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accepted registrations with account ids after the largest stored id, in seq order."""
    accepted = verdicts.filter((F.col("kind") == "register") & F.col("error").isNull()).select(
        "seq", "key", "queue_rank"
    )
    base = accounts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    numbered = number_rows(with_totals(accepted, base), ["seq"], "account_id", F.col("_base") + 1)
    return numbered.join(registrations, "seq").drop("_base")


def account_registration(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Verdict per registration; accepted ones get new account ids in seq order."""
    regs = registration_requests(requests)
    verdicts = _replay(regs, None, accounts)
    numbered = _numbered_registrations(verdicts, regs, accounts).select("seq", "account_id")
    return (
        verdicts.join(regs.select("seq", "role"), "seq")
        .join(numbered, "seq", "left")
        .select("seq", "error", F.col("error").isNull().alias("accepted"), "role", "account_id")
    )


def registered_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """The accounts table with accepted registrations appended (digests, never passwords)."""
    regs = registration_requests(requests)
    verdicts = _replay(regs, None, accounts)
    new = _numbered_registrations(verdicts, regs, accounts).select(
        F.col("account_id").alias("id"),
        "email",
        "password_digest",
        "forename",
        "surname",
        F.col("role").alias("user_type"),
    )
    return accounts.unionByName(new)


def account_deletion(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Verdict per deletion; an accepted one removes the lowest-id live account of the email."""
    dels = deletion_requests(requests)
    verdicts = _replay(None, dels, accounts)
    queue = _stored_queue(accounts).select("key", F.col("queue_rank").alias("delete_rank"), F.col("id").alias("deleted_id"))
    return left_join_present(verdicts, queue, ["key", "delete_rank"]).select("seq", "error", "deleted_id")


def remaining_accounts_after_deletion(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """The accounts table without the accounts removed by accepted deletions."""
    deleted = account_deletion(requests, accounts).filter(F.col("deleted_id").isNotNull())
    return accounts.join(deleted, accounts.id == deleted.deleted_id, "left_anti")


def account_log_replay(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts after all registrations and deletions, applied together in seq order."""
    regs = registration_requests(requests.filter(F.col("action").isin(*REGISTER_ACTIONS)))
    dels = deletion_requests(requests.filter(F.col("action") == "delete"))
    verdicts = _replay(regs, dels, accounts)
    new = _numbered_registrations(verdicts, regs, accounts).select(
        F.col("account_id").alias("id"),
        "key",
        "queue_rank",
        "email",
        "password_digest",
        "forename",
        "surname",
        F.col("role").alias("user_type"),
    )
    deletes = verdicts.filter(F.col("delete_rank").isNotNull()).groupBy("key").agg(
        F.max("delete_rank").alias("_popped")
    )
    stored = accounts.join(_stored_queue(accounts).drop("key"), "id").withColumn("key", F.lower("email")).select(
        "id", "key", "queue_rank", "email", "password_digest", "forename", "surname", "user_type"
    )
    everyone = stored.unionByName(new)
    return (
        everyone.join(deletes, "key", "left")
        .filter(F.col("queue_rank") > F.coalesce("_popped", F.lit(0)))
        .select("id", "email", "password_digest", "forename", "surname", "user_type")
    )


def deleted_addresses(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(address)``: lower-cased emails whose accounts the log deletes, without any that an account still has after it."""
    regs = registration_requests(requests.filter(F.col("action").isin(*REGISTER_ACTIONS)))
    dels = deletion_requests(requests.filter(F.col("action") == "delete"))
    change = F.when(F.col("kind") == "register", 1).otherwise(-1)
    changes = _replay(regs, dels, accounts).filter(F.col("error").isNull()).groupBy(F.col("key").alias("address")).agg(
        F.sum(change).alias("change"), F.count_if(F.col("kind") == "delete").alias("deletions")
    )
    stored = accounts.groupBy(F.lower("email").alias("address")).agg(F.count(F.lit(1)).alias("stored"))
    left = F.coalesce("stored", F.lit(0)) + F.col("change")
    return changes.filter("deletions > 0").join(stored, "address", "left").filter(left == 0).select("address")


def login_audit(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Classify login attempts; a success gets the profile claims, valid for an hour."""
    requests = requests.withColumn("_v", parse_body(F.col("body")))
    email, password = string_field(F.col("_v"), "email"), string_field(F.col("_v"), "password")
    attempts = requests.select(
        "seq",
        "ts",
        email.alias("_email"),
        sha256_hex(password).alias("_digest"),
        F.when(_missing(email), "Field email is missing.")
        .when(_missing(password), "Field password is missing.")
        .when(email_invalid(email), "Invalid email.")
        .alias("_static"),
    )
    profiles = accounts.select(
        F.lower("email").alias("_key"),
        F.col("password_digest").alias("_digest"),
        F.struct("id", "email", "forename", "surname", "user_type").alias("_acct"),
    )
    best = profiles.groupBy("_key", "_digest").agg(F.min("_acct").alias("_acct"))
    checked = left_join_present(attempts.withColumn("_key", F.lower("_email")), best, ["_key", "_digest"])
    error = F.coalesce(
        F.col("_static"), F.when(F.col("_acct").isNull(), F.lit("Invalid credentials."))
    )
    ok = error.isNull()
    return checked.select(
        "seq",
        error.alias("error"),
        F.when(ok, F.col("_acct.email")).alias("email"),
        F.when(ok, F.col("_acct.forename")).alias("forename"),
        F.when(ok, F.col("_acct.surname")).alias("surname"),
        F.when(ok, F.array(F.col("_acct.user_type"))).alias("roles"),
        F.when(ok, F.col("ts") + F.expr("INTERVAL 3600 SECONDS")).alias("expires_at"),
    )


def login_failures(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Failed-credential logins with their lower-cased, trimmed email and time."""
    audit = login_audit(requests, accounts).filter(F.col("error") == "Invalid credentials.")
    emails = requests.select(
        "seq", "ts", F.lower(strip_space(string_field(parse_body(F.col("body")), "email"))).alias("email_key")
    )
    return audit.select("seq").join(emails, "seq")


def failure_bursts(failures: DataFrame, window_seconds: int = 600, threshold: int = 5) -> DataFrame:
    """Failures that complete ``threshold`` failures of one email within the window.

    The window is (ts - window, ts], so failures at the same instant count
    together. Each failure looks up how many failures of its email there were
    up to its own time and up to the start of its window; the difference is its
    count. The look-ups are rows of their own, sorted in among the failures
    just after those of the same instant, so that one running count answers
    all of them, however many failures an email has.
    """
    micros = epoch_micros(F.col("ts"))
    rows = failures.select(
        "seq", "email_key", "ts",
        F.explode(
            F.array(
                F.struct(micros.alias("at"), F.lit(0).alias("sign")),
                F.struct(micros.alias("at"), F.lit(1).alias("sign")),
                F.struct((micros - F.lit(window_seconds * 1_000_000)).alias("at"), F.lit(-1).alias("sign")),
            )
        ).alias("_row"),
    ).select("seq", "email_key", "ts", "_row.at", "_row.sign", (F.col("_row.sign") != 0).alias("look_up"))
    order = ["at", "look_up", "seq", "sign"]
    counted = running(
        in_ranges(rows, ["email_key", *order]), ["email_key"], order, sums={"_before": (~F.col("look_up")).cast("long")}
    )
    in_window = F.sum(F.col("sign") * F.col("_before")).alias("failures_in_window")
    return counted.groupBy("seq", "email_key", "ts").agg(in_window).filter(F.col("failures_in_window") >= threshold)


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Emails (trimmed, lower-cased) held by two or more accounts."""
    return (
        accounts.groupBy(F.lower(strip_space(F.col("email"))).alias("email_key"))
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.array_sort(F.collect_set("user_type")).alias("roles"),
        )
        .filter(F.col("accounts") >= 2)
    )


def inactive_accounts(
    accounts: DataFrame, orders: DataFrame, requests: DataFrame, events: DataFrame
) -> DataFrame:
    """Customer and courier accounts never seen on an order or as a request's caller."""
    seen = (
        orders.select(F.lower("email").alias("key"))
        .unionByName(requests.select(F.lower("email").alias("key")))
        .unionByName(events.select(F.lower("email").alias("key")))
        .filter(F.col("key").isNotNull())
        .distinct()
    )
    candidates = accounts.filter(F.col("user_type").isin("customer", "courier")).withColumn(
        "key", F.lower("email")
    )
    return candidates.join(seen, "key", "left_anti").select("id", "email", "user_type")
