"""Operators on texts, against plain versions of what they promise."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarifflow.llm import bpe, quality, secret_scan, shingle_join, token_files
from tarifflow.llm.tables import likely_among
from tarifflow.session import new_work_dir


def groups(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}
                    if words else set())
    least, links = list(range(len(sets))), Counter()
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in sets:
        for i, j in pairs:
            least[i] = least[j] = min(least[i], least[j])
    return {i: (len(s), least[i], links[i]) for i, s in enumerate(sets)}


def test_jaccard_join_finds_every_link(documents, texts):
    for width, percent in ((3, 90), (5, 80)):
        found = shingle_join.similar_documents(documents, width, percent).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == groups(texts, width, percent)


def test_jaccard_join_across_chunks(documents, texts, monkeypatch):
    monkeypatch.setattr(shingle_join, "CHUNK", 7)
    found = shingle_join.similar_documents(documents, 3, 90).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == groups(texts, 3, 90)


def test_chunks_of_far_sizes_do_not_meet(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "CHUNK", 10)
    members = spark.range(3_000).selectExpr("id AS node", "id % 2 AS component", "1 + id % 400 AS n_shingles")
    for percent in (80, 90, 100):
        rows = shingle_join.with_chunks(members, percent).orderBy("node").limit(900).collect()
        met = {(r.component, r.chunk): set(r.others) for r in rows}
        for a in rows[::7]:
            meeting = [b for b in rows if b.component == a.component and b.chunk in met[a.component, a.chunk]]
            near = {b.node for b in rows if b.component == a.component
                    and 100 * min(a.n_shingles, b.n_shingles) >= percent * max(a.n_shingles, b.n_shingles)}
            assert near <= {b.node for b in meeting}
            assert a.n_shingles < 100 or len(meeting) < 0.6 * len(rows) / 2


def test_jaccard_join_moves_only_likely_texts(spark, words, monkeypatch):
    rng, moved = random.Random(3), {}
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(300)]
    texts += [f"{text} end" for text in texts[:10]]

    def counted(rows, keys, key):
        found = likely_among(rows, keys, key)
        moved[key] = found.count() / rows.count()
        return found

    monkeypatch.setattr(shingle_join, "likely_among", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = shingle_join.similar_documents(docs, 3, 90).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == groups(texts, 3, 90)
    assert moved.keys() == {"first", "key"} and max(moved.values()) < 0.1


def test_likely_rows_hold_all_matches(spark, monkeypatch):
    rows, keys = spark.range(-100_000, 100_000), spark.range(0, 100_000, 10)
    few = likely_among(rows.selectExpr("int(id) AS id"), keys, "id")
    assert few.join(keys, "id").count() == 10_000
    assert few.count() < 10_000 + 190_000 / 50
    assert likely_among(rows, keys.limit(0), "id").count() == 0
    monkeypatch.setattr("tarifflow.llm.tables.SEGMENTS", 1)
    more = likely_among(rows, keys, "id")
    assert more.join(keys, "id").count() == 10_000 and few.count() < more.count() < 200_000


def test_jaccard_join_of_nothing(no_documents):
    assert shingle_join.similar_documents(no_documents).collect() == []


def test_tokens_equal_the_library(documents, texts):
    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    rows = documents.select("doc_id", bpe.round_trips(bpe.whole_text(), path).alias("t"),
                            bpe.encoded(documents.text, path).alias("ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row.ids == ids
        assert tuple(row.t) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                hashlib.sha256(text.encode()).hexdigest())


def test_ids_in_place_of_texts(documents, texts, no_documents):
    path = bpe.default_vocabulary()
    known = bpe.Codec(path)
    found = bpe.with_ids(documents, path, ids="node")
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "node"]
    assert {r.doc_id: r.node for r in found.collect()} == {
        i: known.encode(t or "").tolist() for i, t in enumerate(texts)}
    assert bpe.with_ids(no_documents, path).collect() == []


def test_slices_are_bounded_by_their_text(texts, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE", 5_000)
    rows = pa.RecordBatch.from_pydict({"text": texts})
    parts = [part["text"].to_pylist() for part in bpe.slices(rows, "text")]
    assert sum(parts, []) == texts
    assert all(sum(len((t or "").encode()) for t in part[:-1]) <= 5_000 for part in parts)


def test_token_files_round_trip(spark, documents, texts):
    path, folder = token_files.default_vocabulary(), new_work_dir(spark, "test-tokens")
    library = Tokenizer.from_file(path)
    size = library.get_vocab_size()
    token_files.write_tokens(token_files.tokenized(documents, path), folder, size)
    rows = token_files.read_tokens(spark, folder).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    shards = [r.shard for r in rows]
    assert shards == sorted(shards)


def test_token_files_of_a_folder(spark, documents, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    documents.write.parquet(f"{root}/documents.parquet")
    library = Tokenizer.from_file(token_files.default_vocabulary())
    want, start = {}, 0
    for doc_id, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want[doc_id] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    rows = token_files.document_token_files(spark, root).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(texts)


def test_token_files_of_nothing(spark, no_documents, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    no_documents.write.parquet(f"{root}/documents.parquet")
    assert token_files.document_token_files(spark, root).collect() == []


def test_rare_pieces_are_forgotten(monkeypatch, texts):
    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    path = bpe.default_vocabulary()
    known, library = bpe.Codec(path), Tokenizer.from_file(path)
    for text in filter(None, texts):
        known.encode("always here")
        assert known.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(known) <= 51 and len(known.older) <= 51


def test_packed_numbers():
    numbers = (2 ** np.random.default_rng(0).uniform(0, 32, 1001)).astype("<u4")
    for part in (numbers, numbers[:0], numbers[:1]):
        assert zlib.crc32(token_files.unpacked(len(part), *token_files.packed(part)).tobytes()) \
            == zlib.crc32(part.tobytes())


def test_secrets_of_made_up_texts():
    key = "AKIA" + "Z" * 16  # made up, as are all credentials here
    text = f'é token = "abc123" password: x {key} ' + "ab" * 12 + " Secret:secret=abcdef"
    spans = [(kind, text[a:b]) for kind, a, b in secret_scan.spans_in(text)]
    assert spans == [("assign", 'token = "abc123'), ("access", key), ("hex", "ab" * 12),
                     ("assign", "Secret:secret=abcdef")]
    assert secret_scan.spans_in("password: token: abcdefgh") == []
    assert secret_scan.spans_in("") == []


def test_private_keys_are_masked_whole(spark):
    body = [("Zx9+/kQ" * 10)[i:i + 64] for i in range(6)] + ["Zx9kQ=="]  # a made-up key
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""]
    keys = ["\n".join([begin, *body, end]), "\r\n".join([begin, *fields, *body, end]),
            "\\n".join([begin, *body, end]), "\n# ".join([begin, *body, end]),
            "\n".join([begin, *body]), "\n".join([begin, *fields, *body]), " ".join([begin, *body]),
            "\n".join([begin, *body[:3], "Zx9kQ"]), begin]
    docs = spark.createDataFrame([(i, f"Before it.\n{key}\nAfter it, text.") for i, key in
                                  enumerate(keys)], "doc_id long, text string")
    found = secret_scan.with_secrets(docs, new_work_dir(spark, "test-ledger"))
    assert {r.text for r in found.select(secret_scan.masked(F.col("text"), F.col("secrets")).alias("text")).collect()} == {
        "Before it.\n[private_key]\nAfter it, text."}


def test_ledger_scans_each_text_once(spark):
    ledger = new_work_dir(spark, "test-ledger")
    first = spark.createDataFrame([(1, "token = made-up-1"), (2, "token = made-up-1"), (3, None)],
                                  "doc_id long, text string")
    later = first.unionByName(spark.createDataFrame([(4, "secret: made-up-2")], first.schema))
    assert secret_scan.update_ledger(first, ledger).count() == 1
    found = secret_scan.with_secrets(later, ledger).withColumn("text", secret_scan.masked(F.col("text"), F.col("secrets")))
    assert [(r.doc_id, r.text, len(r.secrets)) for r in found.orderBy("doc_id").collect()] == [
        (1, "[assign]", 1), (2, "[assign]", 1), (3, None, 0), (4, "[assign]", 1)]
    assert spark.read.parquet(ledger).count() == 2


def test_secrets_of_every_copy(spark, documents, texts, no_documents, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(4)  # made-up credentials among the texts
    made_up = ["token=abc123 ", "AKIA" + "B7" * 12, " api_key: 'zz/yy+xx'", "0123456789abcdef" * 2, "Secret=a"]
    rows = [(i, t and t + rng.choice(made_up) + t[:50]) for i, t in enumerate(texts * 2)]
    rows += [(len(rows) + i, "password = made-up-7") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(
        f"{root}/documents.parquet")
    rules = {"assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    want = {}
    for doc_id, text in rows:
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}")
                 for order, (kind, (pattern, group, least)) in enumerate(rules.items())
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        counts = [sum(s[1] == order for s in spans) for order in range(3)]
        joined = ",".join(s[2] for s in sorted(spans))
        want[doc_id] = (*counts, hashlib.sha256(joined.encode()).hexdigest())
    ledger = new_work_dir(spark, "test-ledger")
    for _ in range(2):
        found = secret_scan.document_secrets(spark, root, ledger).collect()
        assert {r.doc_id: tuple(r)[1:5] for r in found} == want and len(found) == len(rows)
    entries = spark.read.parquet(ledger)
    assert entries.count() == len({t for _, t in rows if t})
    assert secret_scan.with_secrets(no_documents, ledger).collect() == []


def test_repeated_words(texts):
    for text in [*texts, "a b c d e f g h " * 3, "a " * 9, "x a b c d e f g h y a b c d e f g h"]:
        words = (text or "").encode().split()
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(runs)
        covered = {i + d for i, r in enumerate(runs) if times[r] > 1 for d in range(8)}
        assert quality.repeated_words(words) == len(covered)


def test_quality_measures(documents, texts, no_documents):
    rows = quality.judged(documents, quality.default_vocabulary()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 20 or 100 * row.n_repeat_words > 30 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality.judged(no_documents, quality.default_vocabulary()).collect() == []


def test_numbers_do_not_spoil_prose(spark):
    # Made-up people and numbers.
    clean = ("Please call Anna at +1 (487) 555-7209 or 555-0199 before noon and pay with the card "
             "4736962573099581 or 4000123412341234 so that we can send the books to your home; "
             "the account is 00417-99120-5538-21 and the key is 9f8e7d6c5b4a39281706f5e4d3c2b1a0.")
    table = " ".join(f"row {i} {i * 7919} {i * 104729}" for i in range(30))
    docs = spark.createDataFrame([(1, clean, "en"), (2, table, "en")],
                                 "doc_id long, text string, lang string")
    rows = quality.judged(docs, quality.default_vocabulary()).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, False]


def test_clean_prose_in_every_script(spark):
    prose = {
        "Greek": "Η βιβλιοθήκη της πόλης ανοίγει κάθε μέρα στις εννέα. Οι επισκέπτες μπορούν να "
                 "δανειστούν βιβλία για τρεις εβδομάδες και να διαβάσουν εφημερίδες στη μεγάλη αίθουσα.",
        "Cyrillic": "Міська бібліотека відкривається щодня о дев'ятій годині. Відвідувачі можуть брати "
                    "книжки на три тижні та читати газети у великій залі на першому поверсі будинку.",
        "Armenian": "Քաղաքի գրադարանը բացվում է ամեն օր ժամը իննին։ Այցելուները կարող են գրքեր վերցնել "
                    "երեք շաբաթով և թերթեր կարդալ մեծ դահլիճում։ Այնտեղ կա նաև սենյակ երեխաների համար։",
        "Hebrew": "הספרייה העירונית נפתחת בכל יום בשעה תשע. המבקרים יכולים לשאול ספרים לשלושה שבועות "
                  "ולקרוא עיתונים באולם הגדול שבקומה הראשונה של הבניין הישן.",
        "Arabic": "تفتح مكتبة المدينة كل يوم في الساعة التاسعة. يمكن للزوار استعارة الكتب لمدة ثلاثة "
                  "أسابيع وقراءة الصحف في القاعة الكبيرة في الطابق الأول من المبنى القديم.",
        "Devanagari": "शहर का पुस्तकालय हर दिन सुबह नौ बजे खुलता है। पाठक तीन हफ्ते के लिए किताबें ले जा "
                      "सकते हैं और पहली मंजिल के बड़े कमरे में अखबार पढ़ सकते हैं।",
        "Bengali": "শহরের গ্রন্থাগার প্রতিদিন সকাল নয়টায় খোলে। পাঠকেরা তিন সপ্তাহের জন্য বই নিতে পারেন এবং "
                   "বড় ঘরে বসে খবরের কাগজ পড়তে পারেন। সেখানে শিশুদের জন্য আলাদা ঘর আছে।",
        "Tamil": "நகர நூலகம் தினமும் காலை ஒன்பது மணிக்குத் திறக்கும். வாசகர்கள் மூன்று வாரங்களுக்குப் புத்தகங்களை "
                 "எடுத்துச் செல்லலாம், பெரிய அறையில் செய்தித்தாள் படிக்கலாம். அங்கே குழந்தைகளுக்கு ஒரு தனி அறை உண்டு.",
        "Georgian": "ქალაქის ბიბლიოთეკა ყოველდღე ცხრა საათზე იღება. მკითხველს შეუძლია წიგნები სამი კვირით "
                    "წაიღოს და დიდ დარბაზში გაზეთები წაიკითხოს. იქ ბავშვებისთვის ცალკე ოთახიც არის.",
        "Hangul": "시립 도서관은 매일 아침 아홉 시에 문을 연다. 방문객은 책을 삼 주 동안 빌릴 수 있고 "
                  "일 층의 큰 방에서 신문을 읽을 수 있다. 어린이를 위한 방도 따로 있다.",
        "Han": "市立圖書館每天早上九點開門。讀者可以借書三個星期，也可以在一樓的大廳裡看報紙。"
               "那裡還有一個給孩子們的房間，週末常常有人來講故事。",
        "Kana": "市の図書館は毎日九時に開きます。利用者は本を三週間借りることができ、"
                "一階の大きな部屋で新聞を読むこともできます。子供のための部屋もあります。",
        "Thai": "ห้องสมุดของเมืองเปิดทุกวันตอนเก้าโมงเช้า ผู้อ่านยืมหนังสือได้สามสัปดาห์ "
                "และอ่านหนังสือพิมพ์ในห้องใหญ่ชั้นล่างได้ มีห้องสำหรับเด็กด้วย",
        "other": "ఉదయం సముద్రం మీద సూర్యుడు ఉదయించాడు, మత్స్యకారులు నిండిన వలలతో ఓడరేవుకు తిరిగి వచ్చారు. "
                 "పిల్లలు చేపలను చూడటానికి పరుగెత్తారు, మహిళలు భోజనం సిద్ధం చేస్తూ వాతావరణం గురించి మాట్లాడారు.",
    }
    assert {s: quality.main_script(t) for s, t in prose.items()} == {s: s for s in prose}
    rows = [(s, t, None) for s, t in prose.items()] + [("short", "你好，世界。", None),
                                                       ("repeated", "今天天气很好我们去" * 20, "zh")]
    docs = spark.createDataFrame(rows, "name string, text string, lang string")
    found = quality.judged(docs, quality.default_vocabulary())
    assert {r.name for r in found.where("good").collect()} == set(prose)
    assert found.where("kept AND base_failed").count() == 0
    assert found.where(quality.is_good(F.col("text"), F.col("lang"), quality.default_vocabulary())
                       ).count() == len(prose)


def test_sets_at_the_threshold_share_a_key():
    rng = np.random.default_rng(2)
    for percent in (80, 90):
        for size in (10, 50, 60, 70, 100, 2_000):
            union = rng.integers(0, 2 ** 64, size, np.uint64)
            apart = size * (100 - percent) // 100
            keys = [shingle_join.candidate_keys(s, percent) for s in (union, union[apart:])]
            assert len(np.intersect1d(*keys))
    assert not len(shingle_join.candidate_keys(union[:0], 80))
