"""Chat snapshots and page languages on small rows made up for these tests."""

from promolab.llm import chat, language


def test_snapshots_collapse_to_the_longest_conversation(spark):
    turns = ["hello", "hi <|user|>", "bye"]
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", turns[t]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3))
            for t in range(n)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "lost"), (6, None, None, None)]
    found = {r.conv_id: r for r in chat.format_chats(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == {3, 5, 6}
    assert found[3].n_logged == 2 and found[5].n_turns == 1
    assert found[3].text == ("<|user|>\nhello<|end|>\n<|assistant|>\nhi < |user|><|end|>\n<|user|>\nbye<|end|>\n")


def test_page_languages_match_their_address(spark, data_root):
    folder = f"{data_root}/sf0.01"
    urls = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rows = language.page_languages(spark, folder).join(urls, "page_id").collect()
    assert len(rows) == urls.count()
    assert sum(f"/{r.lang}/" in r.url for r in rows) >= 0.97 * len(rows)
