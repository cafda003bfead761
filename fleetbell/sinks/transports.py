"""Ways to post a notification. A transport is any picklable callable; it runs on the executors."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class DeliveryAttempt:
    """One try at delivering an outbox item. ``try_no`` counts from 1 over all runs of the job."""

    item: str
    url: str
    payload: str
    try_no: int


# A transport answers with the HTTP status, or with None if the other side gave no answer.
Transport = Callable[[DeliveryAttempt], int | None]


@dataclass(frozen=True)
class HttpTransport:
    """POSTs the JSON payload, pausing before a repeated try.

    A task that is lost after posting is run again, so a post can be repeated. The ``Idempotency-Key``
    header lets the receiver tell.
    """

    timeout_seconds: float = 10.0
    retry_pause_seconds: float = 1.0

    def __call__(self, post: DeliveryAttempt) -> int | None:
        if post.try_no > 1:
            time.sleep(self.retry_pause_seconds)
        headers = {"Content-Type": "application/json", "Idempotency-Key": post.item}
        try:
            # Webhooks are edited by hand, and urllib would also open file: and ftp: addresses.
            if urllib.parse.urlsplit(post.url).scheme not in ("http", "https"):
                return None
            request = urllib.request.Request(
                post.url, post.payload.encode(), headers, method="POST"
            )
            with urllib.request.build_opener(_NoRedirectHandler).open(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status
        except urllib.error.HTTPError as refusal:
            return refusal.code
        except (OSError, ValueError, http.client.HTTPException):
            return None


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """urllib follows a redirect with a GET that has no body, whose success would pass for a delivery."""

    def redirect_request(self, *arguments: object) -> None:
        return None


HTTP = HttpTransport()


def accept_all(post: DeliveryAttempt) -> int:
    """A stand-in for trial runs: sends nothing and reports success."""
    return 200


def unreliable_stand_in(post: DeliveryAttempt) -> int:
    """A stand-in for rehearsing retries: a revoked URL answers 404, any other 503 once and then 200."""
    if "/revoked/" in post.url:
        return 404
    return 503 if post.try_no == 1 else 200
