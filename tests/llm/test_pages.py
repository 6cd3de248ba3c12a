"""Pages as browsers show them, and markup that is broken in any way. All pages are made up for the tests."""

import random
import time

from churnlab.llm.html_text import page_texts, visible_text


def test_cells_that_span_columns_and_rows():
    page = ("<table><tr><th rowspan=2>fruit<th colspan=2>sold<th>left<tr><td>May<td>June<td>now"
            "<tr><td>apple<td>1<td>20<td>3<tr><td colspan=3>nothing else was sold this year<td>-</table>")
    assert visible_text(page).split("\n") == [
        "fruit  sold       left", "       May  June  now", "apple  1    20    3", "nothing else was sold this year  -"]


def test_columns_after_a_long_cell_are_aligned():
    lines = visible_text(f"<table><tr><td>{'long ' * 30}<td>a<tr><td>short<td>b</table>").split("\n")
    assert lines[0].index(" a") == lines[1].index(" b") > 140


def test_hidden_and_shown_again():
    assert visible_text("a<dialog>no</dialog><dialog open>yes</dialog>") == "a\nyes"
    assert visible_text("<details>no<summary>more</summary>no<p>no</p></details><details open><summary>s</summary>yes</details>") == "more\ns\nyes"
    assert visible_text("<p style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</p>") == "yes"
    assert visible_text("<p hidden>no <b style='visibility: visible'>no</b></p>a") == "a"


def test_numbers_of_lists():
    assert visible_text("<ol><li>a<li value=7>b<li>c</ol>") == "1. a\n7. b\n8. c"
    assert visible_text("<ol reversed><li>a<li>b<ol reversed><li>x</ol><li>c</ol>") == "3. a\n2. b\n  1. x\n1. c"
    assert visible_text("<ol reversed start=9><li>a<li>b</ol>") == "9. a\n8. b"


def test_declarations_that_browsers_skip():
    assert visible_text("a<![foo]>b") == "ab" and visible_text("a<![ x") == "a" and visible_text("a<!x>b<?y>c<!-- d") == "abc"
    assert visible_text("1 < 2 <b") == "1 < 2"


def test_no_markup_raises_or_loses_its_way():
    draw = random.Random(8)
    tags = "a b p li ul ol td tr th table details summary dialog svg text math mfrac select option pre textarea head body script style".split()
    parts = ["<", ">", "</", "/>", "<!", "<![", "<!--", "-->", "<?", "]]>", "&", "&#", "&lt", ";", '"', "'", "=", " ", "\n", "\0", "x", "é", "colspan=3", "rowspan=9", "reversed", "value=2"]
    parts += [f"<{t}>" for t in tags] + [f"</{t}>" for t in tags] + [f"<{t} " for t in tags]
    for _ in range(4000):
        assert "\0" not in visible_text("".join(draw.choices(parts, k=draw.randrange(40))))


def test_time_grows_with_length():
    for piece in ("<a ", "<a b=\"", "<a b='>", "<![", "<!--", "</", "<a =\"x\">", "<td>x", "<li>x", "<ul><li>x", "<b><table></i>", "<table><td>", "&#", "<p>text", "<td rowspan=9>", "x<"):
        times = []
        for size in (50_000, 400_000):
            start = time.process_time()
            visible_text(piece * (size // len(piece)))
            times.append(time.process_time() - start)
        assert times[1] < 24 * times[0] + 0.5, (piece, times)


def test_tables_of_pages(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert page_texts(pages).collect() == []
