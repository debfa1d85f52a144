"""Send judge requests in order, rate-limited by a ledger of actual token usage.

If an endpoint charges more tokens than estimated, later waves are throttled. Writes to the store:

- ``calls``: each call's last attempt with its response or error, wave, token usage and that wave's token debt
- ``ledger``: one row per judge and wave, with its requests, estimated and charged tokens, and token debt
- ``quarantined_calls``: calls that individually exceed the budget and are not sent
- ``attempt_log``: a subdirectory used to restore token debt and completed calls on restart
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions.calls import estimate_request_tokens
from evalframe.models import EndpointLoader
from evalframe.models.identity import fingerprint
from evalframe.operators.attempts import last_attempts
from evalframe.operators.ledger import wave_ledger
from evalframe.operators.ordering import by_id
from evalframe.operators.pacing import PacingConfig, make_rate_limited_sender
from evalframe.operators.retries import send_in_rounds
from evalframe.settings import Budget
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store

_REQUEST_COLUMNS = ["judge", "prompt", "reply_schema", "metadata"]
_KEY = ["call_id", "call_digest"]


def run(
    calls: DataFrame,
    store: Store,
    load_endpoint: EndpointLoader,
    budget: Budget = Budget(),
    pacing: PacingConfig = PacingConfig(),
    afresh: bool = False,
) -> DataFrame:
    """Send calls with ``call_id``, ``judge``, ``prompt`` and ``reply_schema`` columns and return the ``calls`` table.

    Each judge's calls are sent in ID order, and failed calls are retried after all the others. An optional
    ``metadata`` column is passed to the endpoint. A call whose content changed under the same ID is resent.
    Reusing a store with a different endpoint fails unless ``afresh`` is set.
    """
    log_store = store.since_fresh_start(afresh)
    log_store.pin(endpoint=fingerprint(load_endpoint))
    digest = F.xxhash64(
        F.to_json(
            F.struct(*[name for name in _REQUEST_COLUMNS if name in calls.columns])
        )
    )
    calls = materialise(
        calls.withColumns(
            {"estimated_tokens": estimate_request_tokens(budget), "call_digest": digest}
        )
    )
    over_budget = F.col("estimated_tokens") > budget.tokens
    send = make_rate_limited_sender(
        load_endpoint, budget, pacing, _KEY, by_id("call_id")
    )
    attempts = send_in_rounds(
        calls.filter(~over_budget), send, log_store / "attempt_log", _KEY
    )
    matching_attempts = attempts.join(calls.select(*_KEY), _KEY, "left_semi")
    outcomes = last_attempts(
        matching_attempts, "charged_tokens", "wave", "debt", "reply", "error"
    )
    tables = {
        "calls": calls.select("call_id", "judge", "estimated_tokens").join(
            outcomes, "call_id", "left"
        ),
        "ledger": wave_ledger(attempts).orderBy("judge", "wave"),
        "quarantined_calls": calls.filter(over_budget).drop("call_digest"),
    }
    return store.write_all(tables)["calls"]
