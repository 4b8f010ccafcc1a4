"""Ingestion jobs: validate forms, ingest portal forms and tracker webhooks, and the webhook stream.

Outputs are written under a batch id derived from the input.  Numbering and
uniqueness also see what earlier batches stored; a stored batch is not stored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infraflow.operators import forms as form_ops
from infraflow.operators import ingest
from infraflow.operators.validation import validate_forms
from infraflow.plans.common import raw
from infraflow.plans.intake import FIXTURE_SECRET
from infraflow.session import batch_id, configure, output_dir, run_name, shared_dir
from infraflow.sources import webhooks as wh
from infraflow.sources.batches import append_requests, with_other_batches
from infraflow.sources.tables import write_snapshot
from infraflow.streaming.feeds import created_messages, read_log_stream
from infraflow.streaming.intake import run_form_intake
from infraflow.streaming.runner import run_batches, run_to_sink


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every portal form checked against the rules of its type, with all failing fields."""
    forms = raw(spark, data_dir, "request_forms")
    out = validate_forms(forms, extra={"jira_ticket_key": provisional_key()})
    return out.select("seq", "request_type", "valid", "errors", "form")


def provisional_key():
    """The portal assigns the ticket key before validating; until numbering runs, forms carry ``FORM-{seq}``."""
    return F.concat(F.lit("FORM-"), F.col("seq").cast("string"))


def ingest_portal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal forms into numbered requests with first events; rejects written beside them."""
    forms = raw(spark, data_dir, "request_forms")

    def plan(existing: DataFrame) -> tuple[DataFrame, DataFrame]:
        requests, _, rejects = ingest.ingest_portal(forms, existing, raw(spark, data_dir, "team_accounts"))
        return requests, rejects

    return append_requests(raw(spark, data_dir, "infra_requests"), data_dir, "portal", batch_id(forms), plan,
                           ingest.first_events)


def _mapped_webhooks(raw_hooks: DataFrame) -> DataFrame:
    """Verified deliveries mapped to forms, checkpointed once: several outputs read them."""
    verified = wh.verify_signatures(raw_hooks, FIXTURE_SECRET).where("signature_ok")
    parsed = wh.parse_webhooks(verified)
    shared_dir(raw_hooks.sparkSession)
    return wh.webhook_forms(parsed.where(F.col("has_key"))).checkpoint(eager=True)


def _store_issues(hooks: DataFrame, data_dir: str, channel: str, batch: str) -> DataFrame:
    """Store one batch of tracker issues: new requests, first events, pending accounts and rejects."""
    spark = hooks.sparkSession
    accounts = raw(spark, data_dir, "team_accounts")

    def plan(existing: DataFrame) -> tuple[DataFrame, DataFrame]:
        mapped = _mapped_webhooks(hooks)
        root = output_dir(spark, run_name(f"account_registrations/{channel}", data_dir))
        registered = form_ops.register_accounts(ingest.webhook_account_forms(mapped),
                                                with_other_batches(accounts, root, batch), channel="webhook")
        write_snapshot(registered, f"{root}/batch={batch}")
        requests, _, rejects = ingest.ingest_webhook_forms(mapped, existing, accounts)
        return requests, rejects

    return append_requests(raw(spark, data_dir, "infra_requests"), data_dir, channel, batch, plan, ingest.first_events)


def ingest_issue_webhooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified tracker issues into requests, first events, pending accounts and rejects."""
    hooks = raw(spark, data_dir, "issue_webhooks")
    return _store_issues(hooks, data_dir, "webhook", batch_id(hooks))


def ingest_webhook_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same job on the webhook log read as a stream; returns all requests stored so far.

    Every micro-batch is stored under its number and sees the keys of those before it.
    A run stopped halfway repeats that micro-batch, so no issue is lost or inserted twice.
    The stream keeps its requests apart from those of ``ingest_issue_webhooks``: run one of the two.
    """
    configure(spark)
    channel = "webhook_stream"

    def store(hooks: DataFrame, number: int) -> None:
        _store_issues(hooks, data_dir, channel, str(number))

    run_batches(read_log_stream(spark, data_dir, "issue_webhooks"), run_name(channel, data_dir), spark, store)
    return spark.read.parquet(output_dir(spark, run_name(f"infra_requests_appended/{channel}", data_dir))).drop("batch")


def form_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal forms read as a stream, with forms delivered again within a day counted once."""
    configure(spark)
    forms = read_log_stream(spark, data_dir, "request_forms")
    return run_form_intake(forms, run_name("form_intake", data_dir), spark).select("seq", "ts", "request_type", "caller_email", "payload")


def created_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request-created message per accepted portal form, under the ticket key it was stored with.

    Forms not ingested yet are stored first; the feed then reads the stored requests as a stream.
    """
    ingest_portal_requests(spark, data_dir)
    root = output_dir(spark, run_name("infra_requests_appended/portal", data_dir))
    requests = spark.readStream.schema(spark.read.parquet(root).schema).parquet(root)
    messages = created_messages(requests, raw(spark, data_dir, "team_accounts"))
    return spark.read.parquet(run_to_sink(messages, run_name("created_feed", data_dir), spark))
