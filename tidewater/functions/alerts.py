"""Chat alert payloads for task outcomes, built as nested structs and serialised with ``to_json``.

Message texts, colours and field titles below are the fixed wording of the alert format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import shorten

# Fixed wording and colours of the two alert kinds.
FAILURE_TEXT = ":alert: *Task Failure Alert!*"
FAILURE_COLOR = "#B22222"
SUCCESS_TEXT = ":alert_green: *Task Success Notification!*"
SUCCESS_COLOR = "#2ECC40"
SUCCESS_MESSAGE = "Flawless execution! Your DAG has successfully completed its tasks."
ERROR_LIMIT = 140


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def _field(title: str, value: Column, short: bool) -> Column:
    return F.struct(F.lit(title).alias("title"), _text(value).alias("value"), F.lit(short).alias("short"))


def failure_message(error: Column) -> Column:
    """The error shortened to 140 code points plus ``...``; null gives an empty text."""
    return shorten(_text(error), ERROR_LIMIT)


def _payload(text: str, color: str, fields: list[Column], run_id: Column) -> Column:
    attachment = F.struct(
        F.lit(color).alias("color"),
        F.array(*fields).alias("fields"),
        F.concat(F.lit("Run ID: "), _text(run_id)).alias("footer"),
    )
    return F.to_json(F.struct(F.lit(text).alias("text"), F.array(attachment).alias("attachments")))


def failure_payload(
    pipeline_id: Column, task_id: Column, log_url: Column, owner: Column, try_number: Column, error: Column, run_id: Column
) -> Column:
    """JSON alert for a failed task try: pipeline, linked task, owner, retry count and message."""
    task_link = F.concat(F.lit("_<"), _text(log_url), F.lit("|"), _text(task_id), F.lit(">_"))
    fields = [
        _field("DAG ID:", pipeline_id, True),
        _field("Task ID:", task_link, True),
        _field("DAG Owner:", owner, True),
        _field("Retry Count:", try_number - 1, True),
        _field("Message:", failure_message(error), False),
    ]
    return _payload(FAILURE_TEXT, FAILURE_COLOR, fields, run_id)


def success_payload(pipeline_id: Column, owner: Column, run_id: Column) -> Column:
    """JSON notice for a successful task try."""
    fields = [
        _field("DAG ID:", pipeline_id, True),
        _field("DAG Owner:", owner, True),
        _field("Message:", F.lit(SUCCESS_MESSAGE), False),
    ]
    return _payload(SUCCESS_TEXT, SUCCESS_COLOR, fields, run_id)
