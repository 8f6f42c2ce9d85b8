from zonecache.operators import envelopes as ev

# Made-up envelopes as a metrics collector might receive them, valid and broken.
BODIES = [
    ('{"evento": "hit", "datos": {"key": "count:Z1:conf=0.0", "t_res": 5e-05}}', (True, "hit", "count:Z1:conf=0.0", "5e-05")),
    ('{"datos": {"t_res": "0.1"}, "evento": " MISS "}', (True, " MISS ", "", "0.1")),
    ('{\n "evento": "error",\n "datos": {"key": null, "x": [1, 2]}\n}', (True, "error", "", "")),
    ('{"evento": 5, "datos": {}}', (False, None, None, None)),
    ('{"evento": "hit", "datos": [1]}', (False, None, None, None)),
    ('{"evento": "hit"}', (False, None, None, None)),
    ('{"evento": "hit", "datos": {"t_res": 0.0012', (False, None, None, None)),
    ("", (False, None, None, None)),
    ("[]", (False, None, None, None)),
    ('{"evento": "hit", "datos": {"key": "k", "t_res": 1.50}}', (True, "hit", "k", "1.50")),
]


def test_parse_body():
    for body, expected in BODIES:
        assert ev.parse_body(body) == expected, body


def test_parse_posts_in_spark(spark):
    posts = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(BODIES)], "post_id long, body string")
    posts = posts.selectExpr("post_id", "timestamp'2024-01-01 00:00:00' AS received_at", "body")
    parsed = ev.parsed_posts(posts)
    logs = {r["post_id"]: r for r in ev.log_rows(parsed).collect()}
    bad = {r["post_id"] for r in ev.quarantine_rows(parsed).collect()}
    for i, (_, expected) in enumerate(BODIES):
        if expected[0]:
            assert (logs[i]["event"], logs[i]["request_key"], logs[i]["latency_s"]) == expected[1:]
        else:
            assert i in bad
    assert len(logs) + len(bad) == len(BODIES)
    totals = ev.collector_totals(ev.log_rows(parsed)).first()
    assert (totals["received"], totals["hits"], totals["misses"], totals["errors"]) == (4, 2, 0, 1)
    assert totals["hit_rate"] == 1.0


def test_half_a_surrogate_pair_becomes_a_question_mark():
    # Made up for the test: an escape that names only half of a character.
    body = '{"evento": "hit\\ud83d", "datos": {"key": "\\ud83d", "t_res": 1}}'
    assert ev.parse_body(body) == (True, "hit?", "?", "1")
