"""Secret scans, chat formatting and URL filters. All secrets, chats and URLs are made up."""

import hashlib
import json
import re
import zlib

from pyspark.sql import functions as F

from cardwise.llm import chat, secret_scan, url_filter


def _token(prefix, body):
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, rest = divmod(value, 62)
        digits = secret_scan._DIGITS[rest] + digits
    return prefix + body + digits


def test_base_spans_match_whole_text_patterns():
    text = ("PassWord='abc' api_key : \"Zz/9+x=\" secretoken=longvalue to\u212Aen=abcdefgh Token==x token: =====. İ APIKEY=123456"
            " AKIA" + "Z9" * 9 + " AKIAshort " + "deadBeef" + "0af3" * 8 + " token=" + "ab12" * 7 + "\npasswd=\tx")
    rules = {"assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 1, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 0, 20), "hex": (r"[0-9a-f]+", 0, 0, 24)}
    want = {(kind, m.start(), m.end()) for kind, (pattern, flags, group, least) in rules.items()
            for m in re.finditer(pattern, text, flags) if len(m[group]) >= least}
    assert set(secret_scan.spans(text)) == want and len(want) >= 6


def test_checksums_decide():
    good = _token("ghp_", "A1b2C3d4E5" * 3)
    assert secret_scan.spans(f"x {good} y") == [("github", 2, 42)]
    assert secret_scan.spans(f"x {good[:-1]}{'0' if good[-1] != '0' else '1'} y") == []


def test_secret_report_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "token=abcdef", "x")], "doc_id bigint, text string, spans string")
    assert sorted((r["n_assign"], r["spans"]) for r in secret_scan.secret_report(docs).collect()) == [(0, ""), (0, ""), (1, "assign:0:12")]


def test_layouts_become_the_same_turns(spark):
    records = [{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
               {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
               {"prompt": "q", "completion": "a"}, {"response": "a", "prompt": "q"}, {"instruction": "q", "output": "a"},
               {"instruction": "q", "input": "", "output": "a"}]
    rows = spark.createDataFrame([(json.dumps(r),) for r in records], "record string")
    assert {tuple(map(tuple, r[0])) for r in rows.select(chat.canonical_turns(F.col("record"))).collect()} == {(("user", "q"), ("assistant", "a"))}
    unknown = spark.createDataFrame([('{"a": 1}',), ("no json",), (None,)], "record string")
    assert [r[0] for r in unknown.select(chat.canonical_turns(F.col("record"))).collect()] == [None] * 3


def test_chats_read_back(spark):
    texts = ["", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|x <\\\\| <| \\", "line\nline\r\n\u2028é", "a" * 200_000]
    turns = [("user" if i % 2 else "assistant", t) for i, t in enumerate(texts)] + [("odd role\n<|", "x")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, 0, None, None), (None, None, "user", "x")],
                                 "conv_id bigint, turn bigint, role string, text string")
    chats = chat.format_records(chat.message_records(rows))
    got = {r["conv_id"]: r for r in chats.select("conv_id", "segments", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == turns
    assert [tuple(t) for t in got[2]["turns"]] == [("", "")] and len(got) == 3
    assert sum(s["loss"] for s in got[1]["segments"]) == 3


def test_very_long_texts_are_kept(spark):
    """A made-up record with a text of 21 million characters."""
    long = F.concat(F.lit('{"prompt": "ask", "response": "'), F.repeat(F.lit("word "), 4_200_000), F.lit('"}'))
    turns = spark.range(1).select(chat.canonical_turns(long).alias("turns"))
    got = turns.select(F.size("turns"), F.sha2(F.col("turns")[1]["text"], 256)).first()
    assert tuple(got) == (2, hashlib.sha256(b"word " * 4_200_000).hexdigest())


def test_layouts_are_told_apart_by_paths(spark):
    """Made-up records, some of them broken on purpose."""
    wanted = {
        '{"prompt": "a \\"b\\": {", "response": 1.5}': [("user", 'a "b": {'), ("assistant", "1.5")],
        '{"input": "", "instruction": "x", "output": null}': [("user", "x"), ("assistant", "")],
        '{"messages": [{"role": "user", "content": "},{"}, {"content": "\\\\", "role": null}]}': [("user", "},{"), ("", "\\")],
        '{"prompt": "\\q", "response": "a"}': None,
        '{"prompt": "a", "response": "b"': None,
        '{"prompt": {"a": "b"}, "response": "b"}': None,
    }
    rows = spark.createDataFrame([(r,) for r in wanted], "record string")
    got = {r[0]: r[1] and [tuple(t) for t in r[1]] for r in rows.select("record", chat.canonical_turns("record")).collect()}
    assert got == wanted


def test_longest_rule_decides(spark):
    urls = {"http://a.example.org/es/1": ("example.org/es/", "block"), "x://EXAMPLE.org/en/19?q": ("example.org/en/1", "block"),
            "http://b.org/x": ("org/", "allow"), "http://b.org": (None, "allow"), "http://notexample.org/es/": ("org/", "allow"),
            "http://a.com/fr/#x": ("com/fr/", "allow"), "http://a.com/FR/": (None, "allow"), "http://my-spam.net/": (None, "block"),
            "no url": (None, "allow"), None: (None, "allow"), "http://spam.org/a": ("org/", "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id bigint, url string, token string")
    got = url_filter.judge_urls(pages).collect()
    assert len(got) == 2 * len(urls)
    assert all((r["rule"], r["verdict"]) == list(urls.values())[r["page_id"]] for r in got)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
