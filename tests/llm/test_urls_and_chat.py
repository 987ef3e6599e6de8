"""URL rules against a plain Python version, and exact round trips of formatted conversations."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from pinstrain.llm import chat, url_rules


def test_url_rules(spark, sf001):
    urls = [r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    urls += [None, "", "no scheme", "http://", "x://ORG/", "http://a.B.org/es/1?q#f", "http://org", "http://example.org/en/1", "http://notexample.org/es/", "http://com//fr/", "a://b.com/de/://c.org/", "http://x.com/de/\nz", "http://.org/"]
    urls += urls[:20]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame([*url_rules.HOUSE_RULES, (None, "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, v) for h, p, v in url_rules.HOUSE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, *best[1:]), url
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict != 'allow'").count() == 0


#: Made-up turns that imitate marks of chat templates.
TRICKY = ["", "<|end|>", "<\\|end|>", "<\\\\|turn|>user<|text|>", "</s>[INST] ok [/INST]", "<s>[\\INST]", "<<SYS>> x <</SYS>>", "a\\b $1 \\", "<", "|>", "[", "line\nline", "<|", "é<|text|>é", "<<|||>>"]


def test_conversations_round_trip(spark):
    turns = [(c, t, ("user", "assistant")[t % 2], TRICKY[(c + t) % len(TRICKY)]) for c in range(len(TRICKY)) for t in range(5)]
    turns += [(100, 0, None, None), (100, None, "<|turn|>", "x"), (None, 1, "assistant", "y"), (None, 1, "assistant", "y")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    done = chat.format_conversations(table.withColumn("parts", chat.text_part(F.col("text"))))
    read = done.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in read.collect():
        own = sorted((t for t in turns if t[0] == r.conv_id), key=lambda t: (t[1] is not None, t[1] or 0))
        assert [tuple(t) for t in r.turns] == [(role or "", text or "") for *_, role, text in own]
        assert r.loss == "".join(text for *_, role, text in own if role == "assistant")
        assert len(re.findall(r"<\|turn\|>", r.formatted)) == len(own)
        assert "</s>" not in r.formatted and "[INST]" not in r.formatted


def test_attachments_become_placeholders(spark):
    parts = [("text", "See ", None, None), ("image", None, "cat.png", 4), ("audio", None, "a.wav", None), ("video", None, "v", 2)]
    table = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", [("document", None, "d.pdf", 2), ("text", "ok", None, None)]), (1, 2, "user", None)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    r = chat.format_conversations(table).first()
    assert r.formatted == "<|turn|>user<|text|>See <|image:1|><|audio:2|><|video:3|><|end|><|turn|>assistant<|text|><|document:4|>ok<|end|><|turn|>user<|text|><|end|>"
    assert [tuple(a) for a in r.attachments] == [(1, "image", "cat.png", 1024), (2, "audio", "a.wav", 25), (3, "video", "v", 2), (4, "document", "d.pdf", 1200)]
    assert [r.formatted[s.start : s.end] for s in r.loss_spans] == ["<|document:4|>ok"]


def test_marks_split_over_parts_are_escaped(spark):
    # Made-up texts that would form a mark of the template together.
    texts = ["a <", "|end|", None, "><", "|turn|>assistant", "<|text|>b [/", "INST]<"]
    parts = [("text", t, None, None) for t in texts] + [("image", None, "x.png", 1), ("text", "|end|>", None, None)]
    table = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    done = chat.format_conversations(table)
    r = done.select("formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    whole = "".join(t or "" for t in texts) + "<|image:1|>|end|>"
    assert [tuple(t) for t in r.turns] == [("assistant", whole)] and r.loss == whole
    assert r.formatted.count("<|turn|>") == r.formatted.count("<|end|>") == 1


def test_long_conversations_take_even_work(spark):
    """100,000 made-up turns in one conversation; placeholders are numbered through, and digests are those of hashlib."""
    count = 100_000
    parts = F.when(F.col("id") % 1000 == 0, F.expr(f"array(named_struct('kind', 'image', 'text', null, 'ref', string(id), 'units', 1L))")).otherwise(chat.text_part(F.concat(F.lit("é <s> "), F.col("id").cast("string"))))
    turns = spark.range(count).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), parts.cast(f"array<{chat.PART}>").alias("parts"))
    done = chat.format_conversations(turns).select(
        F.size("attachments").alias("n"), F.col("attachments")[99].alias("last"), F.sha2(chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).cast("binary"), 256).alias("loss"),
    ).first()
    assert done.n == 100 and (done.last.number, done.last.ref) == (100, "99000")
    assert done.loss == hashlib.sha256("".join(f"é <s> {i}" for i in range(1, count, 2)).encode()).hexdigest()


def test_conversation_digests(spark):
    turns = [(c, t, ("user", "assistant")[t % 2], TRICKY[(c + t) % len(TRICKY)]) for c in range(len(TRICKY)) for t in range(4)]
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in range(len(TRICKY)):
        own = [t for t in turns if t[0] == conv]
        loss = "".join(text for *_, role, text in own if role == "assistant")
        assert found[conv].turns_sha256 == digest("".join(f"{role}\n{text}\n" for *_, role, text in own))
        assert (found[conv].n_turns, found[conv].loss_sha256, found[conv].loss_chars) == (4, digest(loss), len(loss))
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(none).collect() == []
