from meterqa.llm.fixity import audit_replicas


def test_odd_rows(spark):
    # Made-up payloads, deliberately damaged in the second copy.
    index = [(i, f"f{i % 2}", i * 700_000, "x") for i in range(300)] + [(5, "f1", 3_500_000, "x"), (None, "f0", 1, "x"), (900, "f0", 7, "x")]
    good = [(i, f"body {i}") for i in range(300)] + [(7, "body 7"), (None, "?"), (1000, "not indexed")]
    bad = [(i, b) for i, b in good if i != 11] + [(900, "late")]
    bad = [(i, None if i == 20 else "" if i == 21 else b) for i, b in bad]
    bad.remove((7, "body 7"))
    frame = [spark.createDataFrame(rows, "record_id long, payload string") for rows in (good, bad)]
    places = spark.createDataFrame(index, "record_id long, file string, offset long, hash string")
    found = {(r.record_id, r.damage) for r in audit_replicas(places, *frame).collect()}
    assert found == {(7, "changed"), (11, "missing"), (20, "changed"), (21, "changed"), (900, "extra")}
    assert audit_replicas(places, frame[0], frame[0]).count() == 0
    assert audit_replicas(places.limit(0), frame[0], frame[1]).count() == 0
