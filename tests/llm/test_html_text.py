from matchlake.llm.html_text import extract_text, visible_text


def test_layout():
    page = """<title>no</title><style>.ad, #x {display:none}</style><h1>A &amp; B</h1><p>One <b>bold</b>, two<p>Next<br>line
        <div class="ad">no</div><ul><li>a<li>b<ol><li>x<li>y</ol></ul><table><tr><th>Name<th>Count<tr><td>Apples<td>3</table>
        <pre>\n def f():\n   pass\n</pre><span hidden>no</span><script>"<p>no</p>"</script><!-- no -->end</i>"""
    assert visible_text(page) == "\n".join([
        "A & B", "", "One bold, two", "", "Next", "line", "", "- a", "- b", " 1. x", " 2. y", "",
        "Name    Count", "Apples  3", "", " def f():", "   pass", "", "end"])


def test_odd_markup():
    assert visible_text("") == "" and visible_text("plain  text") == "plain text"
    assert visible_text("1 < 2 and <b>open") == "1 < 2 and open"
    assert visible_text('<a href="x>broken <p>still here') != ""
    assert visible_text("</p></table><td>cell") == "cell"
    for part in ("<", "<a ", "<a href=\"x", "<ul><li>", "<table><td>", "<a \"'>", "<!--"):
        visible_text(part * 20_000)  # takes time in proportion to the length


def test_head_without_end_tag():
    assert visible_text("<head><title>T</title><h1>A</h1><p>text") == "A\n\ntext"
    assert visible_text("<html><head>\n<meta charset=utf-8><style>p{}</style>\ntext <b>on</b>") == "text on"
    assert visible_text("<head><noscript><p>no</p></noscript><title>no</title></head><p>yes") == "yes"


def test_styles_for_print_and_some_screens():
    page = "<nav>menu</nav><p class=a>text"
    for style in ("@media print{nav,.a{display:none}}", "@media (max-width:9em){nav{color:red}.a{display:none}}",
                  "@media print{@media screen{nav{display:none}}}", ".b{color:red;nav{display:none}}",
                  "@media print{q{content:'}'}nav{display:none}}", "@media print{/*}*/nav{display:none}}"):
        assert visible_text(f"<style>{style}</style>{page}") == "menu\n\ntext"
    assert visible_text(f"<style media='print'>nav{{display:none}}</style>{page}") == "menu\n\ntext"
    for style in ("@media print{.a{display:none}} nav{color:red;display:none}", "@media screen{nav{display:none}}",
                  "@media print, all{nav{display:none}}", "@layer x{nav{visibility:hidden}}"):
        assert visible_text(f"<style>{style}</style>{page}") == "text"


def test_cells_over_rows_and_of_several_lines():
    assert visible_text("<table><tr><td rowspan=2>A<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>x") == \
        "A  b  c\n   d  e\nf  g\nx"
    assert visible_text("<table><tr><td colspan=2 rowspan=2>A<td>b<tr><td>c<tr><td>d<td>e<td>f") == "A     b\n      c\nd  e  f"
    assert visible_text("<table><tr><td><ul><li>x<li>y</ul><td>right<tr><td>n<td>m<br>k</table>") == \
        "- x  right\n- y\nn    m\n     k"
    assert visible_text("<table><tr><td>o<td><table><tr><td>1<td>2<tr><td>3<td>4</table><td>z</table>") == "o  1  2  z\n   3  4"
    column = "a long line of a page that is laid out as a table"
    assert visible_text(f"<table><tr><td>{column}<p>next<td>side</table>") == f"{column}\n\nnext\nside"
    assert visible_text("<p>Pick <select><option>a<option>b</select> now") == "Pick\na\nb\nnow"
    visible_text("<table><tr>" + "<td rowspan=60000>a" * 5_000 + "<tr><td>b" * 5_000)


def test_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (None, "b"), (2, None), (3, "")], "page_id long, html string")
    got = [(r["page_id"], r["text"]) for r in extract_text(pages.selectExpr("*", "1 as text", "2 as id")).collect()]
    assert sorted(got, key=str) == sorted([(1, "a"), (1, "a"), (None, "b"), (2, ""), (3, "")], key=str)
    assert extract_text(pages.limit(0)).count() == 0
