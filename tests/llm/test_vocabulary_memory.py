from gaugecast.llm import encoding


def test_memory_that_reading_a_vocabulary_took_is_returned(monkeypatch):
    steps = []
    monkeypatch.setattr(encoding, "_held", {})
    monkeypatch.setattr(encoding, "release_memory", lambda: steps.append("released"), raising=False)
    for _ in range(2):
        assert encoding.held("words", "some.json", lambda: steps.append("read") or "vocabulary") == "vocabulary"
    assert steps == ["released", "read", "released"]
