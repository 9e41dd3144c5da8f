from strata.llm import lines, repeats
from corpus_samples import documents, empty, low, texts


def expected_lines(rows):
    first, out = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        kept, every = [], (text or "").split("\n")
        for line in every:
            key = low(line.strip(" \t\n\x0b\x0c\r"))
            if len(key) < 10 or first.setdefault(key, i) == i:
                kept.append(line)
        out[i] = (len(every), len(every) - len(kept), "\n".join(kept))
    return out


def test_lines_keep_their_first_document(spark):
    rows = texts()
    found = lines.keep_lines(documents(spark, rows)).collect()
    assert {r.row.doc_id: (r.n_lines, r.n_dropped, r.kept or "") for r in found} == expected_lines(rows)


def test_lines_of_rows_without_id_or_with_repeated_id(spark):
    line = "a line of some length"
    docs = documents(spark, [(1, line), (1, line), (1, f"{line}\nmore text here"), (2, f"new text here\n{line.upper()} "), (None, line), (3, None), (4, f"short\n{line}"), (5, "short")])
    found = sorted((r.doc_id or 0, r.text or "") for r in lines.drop_repeated_lines(docs).collect())
    assert found == sorted([(1, line), (1, line), (1, f"{line}\nmore text here"), (2, "new text here"), (0, line), (3, ""), (4, "short"), (5, "short")])
    assert lines.drop_repeated_lines(docs).columns == docs.columns


def test_short_lines_outlive_a_repeated_header(spark):
    header = "a header of many texts"
    verse = f"{header}\n春眠不覚暁\n- Yes?\n- No.\n42"
    docs = documents(spark, [(1, header), (2, verse), (3, f"{header}\n \n\t\n"), (4, header)])
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert found == {1: header, 2: verse.removeprefix(f"{header}\n")}


def test_bitmap_holds_runs_of_kept_lines(spark):
    docs = documents(spark, [(1, "first shared line\nsecond shared line"), (2, "own\nFIRST shared line\nsecond shared line\nown\nown")])
    assert [(r.doc_id, [tuple(k) for k in r["keep"]]) for r in lines.keep_bitmaps(docs).collect()] == [(2, [(0, 0), (3, 4)])]


def expected_repeats(rows, least=100):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - least + 1):
            piece = raw[at : at + least]
            if piece in seen:
                gone[at : at + least] = b"\1" * least
            seen.add(piece)
        out[i] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    return out


def test_repeated_passages_match_brute_force(spark):
    for seed in (1, 2):
        rows = texts(seed)
        found = repeats.remove_repeats(documents(spark, rows)).collect()
        assert {r.doc_id: bytes(r.kept) for r in found} == expected_repeats(rows)


def test_crowded_anchors_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 2)
    monkeypatch.setattr(repeats, "PART", 5000)
    rows = texts(3)
    found = repeats.remove_repeats(documents(spark, rows)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected_repeats(rows)


def test_equal_rows_do_not_repeat_each_other(spark):
    text = "".join(f"word{i} " for i in range(60))
    found = repeats.remove_repeats(documents(spark, [(1, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in found) == [(0, len(text)), (1, len(text)), (1, len(text)), (2, 0)]


def test_empty_tables(spark):
    assert lines.drop_repeated_lines(empty(spark)).count() == 0
    assert repeats.remove_repeats(empty(spark)).count() == 0
