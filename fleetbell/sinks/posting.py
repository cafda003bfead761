"""Executor-side webhook delivery: each task runs a bounded round of posts and emits a receipt per attempt."""

import logging
import time
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import Accumulator

from fleetbell.operators.deliveries import SUCCESS_STATUSES
from fleetbell.sinks.transports import DeliveryAttempt, Transport

_MAX_CONCURRENT_WEBHOOKS = 16


class RoundMetrics(NamedTuple):
    """Accumulators updated by the tasks of one posting round.

    ``postponed`` counts items deferred to the next round, and ``undelivered`` those left for a later run.
    ``refusing`` counts webhooks where an item from an earlier run failed again, and ``caught_up`` those whose
    items for this round were all attempted.
    """

    postponed: Accumulator
    undelivered: Accumulator
    refusing: Accumulator
    caught_up: Accumulator


@dataclass(frozen=True)
class PostingRound:
    """Posts the first ``max_items`` of a task's queue, and stops starting new items after ``max_seconds``.

    Each webhook's items are posted in order on a separate thread, so an unresponsive webhook does not block others.
    """

    transport: Transport
    key: Sequence[str]
    receipt_schema: pa.Schema
    max_tries: int
    max_items: int
    max_seconds: float
    tally: RoundMetrics

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items_by_webhook = defaultdict(list)
        remaining_capacity = self.max_items
        for batch in batches:
            routable_batch = batch.filter(batch["webhook_url"].is_valid())
            selected_items = routable_batch[:remaining_capacity].to_pylist()
            for item in selected_items:
                items_by_webhook[item["webhook_url"]].append(item)
            remaining_capacity -= len(selected_items)
            self.tally.undelivered.add(len(batch) - len(routable_batch))
            self.tally.postponed.add(len(routable_batch) - len(selected_items))

        with ThreadPoolExecutor(_MAX_CONCURRENT_WEBHOOKS) as pool:
            post_items = partial(
                self._serve, deadline=time.monotonic() + self.max_seconds
            )
            webhook_results = list(pool.map(post_items, items_by_webhook.values()))
        receipts_by_item = list(chain.from_iterable(webhook_results))
        self.tally.postponed.add(
            self.max_items - remaining_capacity - len(receipts_by_item)
        )
        self.tally.undelivered.add(
            sum(
                receipts[-1]["http_status"] not in SUCCESS_STATUSES
                for receipts in receipts_by_item
            )
        )
        self.tally.refusing.add(
            sum(_is_repeat_failure(receipts[-1]) for receipts in receipts_by_item)
        )
        self.tally.caught_up.add(
            sum(
                len(attempted) == len(queued)
                for attempted, queued in zip(webhook_results, items_by_webhook.values())
            )
        )
        yield pa.RecordBatch.from_pylist(
            list(chain.from_iterable(receipts_by_item)), self.receipt_schema
        )

    def _serve(self, items: list[dict], deadline: float) -> list[list[dict]]:
        """Post one webhook's items and return receipts per item. Stop at the deadline or if a backlog item fails again."""
        receipts_by_item = []
        for item in items:
            receipts_by_item.append(self._try_item(item))
            if (
                _is_repeat_failure(receipts_by_item[-1][-1])
                or time.monotonic() > deadline
            ):
                break
        return receipts_by_item

    def _try_item(self, item: dict) -> list[dict]:
        item_id = "/".join(str(item[column]) for column in self.key)
        receipts = []
        for try_no in range(item["tries"] + 1, item["tries"] + self.max_tries + 1):
            status = self._post(
                DeliveryAttempt(item_id, item["webhook_url"], item["payload"], try_no)
            )
            receipts.append(
                {
                    **item,
                    "try_no": try_no,
                    "http_status": status,
                    "sent_at": datetime.now(UTC),
                }
            )
            if status in SUCCESS_STATUSES:
                break
        return receipts

    def _post(self, attempt: DeliveryAttempt) -> int | None:
        """Call the transport, treating exceptions as no response. Failing the task would lose its other receipts."""
        try:
            return self.transport(attempt)
        except Exception:
            logging.getLogger(__name__).exception(
                "try %d of item %s failed", attempt.try_no, attempt.item
            )
            return None


def _is_repeat_failure(last_receipt: dict) -> bool:
    return (
        last_receipt["tries"] > 0
        and last_receipt["http_status"] not in SUCCESS_STATUSES
    )
