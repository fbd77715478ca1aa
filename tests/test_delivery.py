"""Test alert delivery without network access, using a fake webhook URL and responses."""

import io
import itertools
import time
import urllib.request
import uuid
from datetime import timedelta

import pytest

from storekeep.sources.outbox import OUTBOX_SCHEMA, Outbox
from storekeep.sources.webhook import make_webhook_sender
from storekeep.streaming.delivery import AlertDeliveryStream
from storekeep.streaming.jobs import WEBHOOK_SETTING, deliver_alerts
from tests.build import make_df, collect_sorted


def test_alerts_get_up_to_three_attempts_without_duplicates_on_restart(spark, tmp_path):
    posts_dir = tmp_path / "posts"
    posts_dir.mkdir()

    def flaky_send(alert_id: str, payload: str, attempt: int) -> None:
        (posts_dir / f"{payload}.{attempt}.{uuid.uuid4().hex}").touch()
        if attempt < int(payload):
            raise TimeoutError("no answer")

    class FakeClock:
        now = 1_700_000_007.0

        def time(self) -> float:
            return self.now

        def sleep(self, seconds: float) -> None:
            self.now += seconds

    outbox = Outbox(spark, str(tmp_path / "outbox"))
    for payloads in (["2", "9"], ["2", "1"]):
        outbox.queue(
            "test",
            make_df(
                spark,
                "site_id bigint, payload string",
                [(1, payload) for payload in payloads],
            ),
        )
        delivery = AlertDeliveryStream(
            spark, str(tmp_path / "delivery"), flaky_send, clock=FakeClock()
        )
        attempts_df = delivery.catch_up(outbox.stream())

    timeout_error = "TimeoutError: no answer"
    assert collect_sorted(attempts_df, "payload", "try_no", "error", "state") == [
        ("1", 1, None, "delivered"),
        ("2", 1, timeout_error, "delivered"),
        ("2", 2, None, "delivered"),
        *(("9", attempt, timeout_error, "failed") for attempt in (1, 2, 3)),
    ]
    assert sorted(post.stem for post in posts_dir.iterdir()) == [
        "1.1",
        "2.1",
        "2.2",
        "9.1",
        "9.2",
        "9.3",
    ]
    for (earlier,), (later,) in itertools.pairwise(
        collect_sorted(attempts_df.filter("payload = '9'"), "tried_at")
    ):
        assert later - earlier == timedelta(seconds=300)


def test_replaying_committed_batch_does_not_resend(spark, tmp_path, out_dir):
    delivery = AlertDeliveryStream(
        spark, out_dir, lambda *_: (tmp_path / f"{uuid.uuid4().hex}.post").touch()
    )
    alert_df = make_df(
        spark,
        f"{OUTBOX_SCHEMA}, tries array<struct<tried_ms: bigint, error: string>>",
        [("a", "t", 1, "", [])],
    )
    for _ in range(2):
        delivery.apply(alert_df, 0)
    assert len(list(tmp_path.glob("*.post"))) == delivery.read().count() == 1


def test_running_stream_retries_without_new_alerts(spark, tmp_path, out_dir):
    def fail_first_attempt(alert_id: str, payload: str, attempt: int) -> None:
        if attempt == 1:
            raise TimeoutError("no answer")

    outbox = Outbox(spark, str(tmp_path / "outbox"))
    outbox.queue("test", make_df(spark, "site_id bigint, payload string", [(1, "")]))
    delivery = AlertDeliveryStream(spark, out_dir, fail_first_attempt, retry_seconds=1)
    query = delivery.start(outbox.stream(), every="1 second")
    deadline = time.monotonic() + 90
    try:
        while (
            delivery.read().filter("accepted").isEmpty() and time.monotonic() < deadline
        ):
            query.awaitTermination(1)
    finally:
        query.stop()
    assert collect_sorted(delivery.read(), "try_no", "accepted") == [
        (1, False),
        (2, True),
    ]


@pytest.mark.parametrize(
    ("answer", "accepted"),
    [(b'{"errcode": 0}', True), (b"ok", True), (b'{"errcode": 7}', False)],
)
def test_sender_posts_json_and_raises_on_error_code(monkeypatch, answer, accepted):
    requests = []
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda request, timeout: requests.append(request) or io.BytesIO(answer),
    )
    send = make_webhook_sender("https://chat.example.invalid/send?token=made-up")
    if accepted:
        send("id", '{"text": "日"}', 1)
    else:
        with pytest.raises(ConnectionError, match="code 7"):
            send("id", '{"text": "日"}', 1)
    assert [(request.get_method(), request.data.decode()) for request in requests] == [
        ("POST", '{"text": "日"}')
    ]


def test_deliver_alerts_reads_url_from_config_without_leaking_token(spark, out_dir):
    Outbox(spark, f"{out_dir}/outbox").queue(
        "test", make_df(spark, "site_id bigint, payload string", [])
    )
    spark.conf.set(WEBHOOK_SETTING, "chat.example.invalid/send?token=made-up")
    with pytest.raises(ValueError, match="not a valid HTTP URL") as exc_info:
        deliver_alerts(spark, out_dir=out_dir)
    assert "made-up" not in str(exc_info.value)
    spark.conf.set(WEBHOOK_SETTING, "https://chat.example.invalid/send?token=made-up")
    assert deliver_alerts(spark, out_dir=out_dir).isEmpty()
