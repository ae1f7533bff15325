"""The prefix trie of conversations, compared with a plain one over made-up chats."""

import hashlib
import random
from collections import Counter, defaultdict

from tabwright.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        words = len((k[-1][1]).split()) if k else 0
        for d in range(len(k) + 1):
            leaves[k[:d]] += children[k] == 0
            saved[k[:d]] += (len(m) - 1) * words
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(m), len(k), min(members[k[:-1]]) if k else -1, len(m), children[k], leaves[k], saved[k],
                   digest(c for c in m if len(conversations[c]) == len(k))) for k, m in members.items())


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def test_trie_of_branching_conversations(spark):
    # made-up chats: few distinct turns, so that beginnings are shared; some go on over several blocks
    random.seed(3)
    said = lambda: (random.choice(["user", "assistant"]), random.choice(["yes", "no  more", "a b c", ""]))
    chats = {c: tuple(said() for _ in range(random.choice([1, 2, 3, 8, 9]))) for c in range(300)}
    long = tuple(said() for _ in range(40))
    chats |= {400: long, 401: long[:16], 402: long[:17], 403: (*long[:24], ("user", "end")), 404: long}
    rows = [(c, None if i == 0 else i, r, t or None) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], SCHEMA)
    ids = spark.createDataFrame([(500,), (7,), (7,), (None,)], "conv_id bigint")
    assert found(prefix_trie(turns)) == plain_trie(chats)
    assert found(prefix_trie(turns.withColumn("depth", turns.turn), ids)) == plain_trie(chats | {500: ()})


def test_long_text_repeated_rows_and_no_rows(spark):
    # made-up chats: the repeated row is a second turn
    turns = spark.createDataFrame([(1, 1, "user", "word " * 200_000), (1, 1, "user", "word " * 200_000), (2, 5, "user", "word " * 200_000)], SCHEMA)
    nodes = {(r["conv_id"], r["depth"]): r for r in prefix_trie(turns).collect()}
    assert nodes.keys() == {(1, 0), (1, 1), (1, 2)}
    assert nodes[1, 0]["saved_tokens"] == 200_000 and nodes[1, 1]["n_convs"] == 2
    assert prefix_trie(turns.limit(0)).collect() == []
