"""Send alert payloads to a chat webhook."""

import json
import urllib.request
from collections.abc import Callable

# A sender takes an alert id, a payload and the attempt number. It raises unless the alert was accepted.
Sender = Callable[[str, str, int], None]


def make_webhook_sender(url: str, timeout_seconds: float = 10) -> Sender:
    """Return a sender that posts to ``url``. The URL contains the access token, so error messages omit it."""
    if (
        not url.startswith(("https://", "http://"))
        or not url.isprintable()
        or " " in url
    ):
        raise ValueError("the webhook address is not a valid HTTP URL")

    def send_alert(alert_id: str, payload: str, attempt: int) -> None:
        headers = {
            "Content-Type": "application/json; charset=utf-8",
            "Idempotency-Key": alert_id,
        }
        request = urllib.request.Request(url, payload.encode(), headers)
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            body = response.read().strip()
        # Chat services report rejections, such as rate limiting, with HTTP 200 and an error code in the body.
        if body.startswith(b"{") and (error_code := json.loads(body).get("errcode")):
            raise ConnectionError(f"try {attempt} was refused with code {error_code}")

    return send_alert
