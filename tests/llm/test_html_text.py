from __future__ import annotations

from claimcheck.llm.html_text import extract_text, main_text

LONG = "This is the story of a house that was built by the sea and of all the people who have lived in it since then."


def test_article_without_side_matter():
    page = f"""<html><head><title>no</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=x>Menu</a>
    </nav><div class="cookie-notice">{LONG}</div><article><header><h1>A &amp; B</h1></header><script>var t="</p>";</script>
    <p>Short<br>one.<p>{LONG}<b> Bold</b>ly.</p><aside>{LONG}</aside><section id="comments"><p>{LONG}</p></section>
    </article><form>{LONG}</form><footer>&copy; me</footer>"""
    assert main_text(page) == f"A & B\nShort one.\n{LONG} Boldly."


def test_blocks_without_an_article():
    page = (f"<div><a href=1>One</a> <a href=2>Two</a></div><h1>Heading</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p>"
            f"<p>{'word ' * 30}</p><div>End</div>")
    assert main_text(page) == f"Heading\n{LONG}\nShort.\n{LONG}"


def test_wrappers_of_the_whole_page_are_no_side_matter():
    side = f"<nav>Menu</nav><div class='sidebar'>{LONG}</div><div id='comments'><article class='comment'>{LONG}</article></div>"
    text = f"<div class='entry-header'><h1>Title</h1></div><p>{LONG * 9}</p>"
    for start, end in (("<form>", "</form>"), ("<div class='site has-sidebar'>", "</div>")):
        assert main_text(f"{start}<article>{text}</article>{side}{end}") == f"Title\n{LONG * 9}"
        assert main_text(f"{start}<div>{text}</div>{side.split('<div id')[0]}{end}") == f"Title\n{LONG * 9}"
    assert main_text(f"<div class='has-sidebar'><main>{text}</main></div><p>{'word ' * 900}</p>") == f"Title\n{LONG * 9}"
    assert main_text(f"<article>{LONG}</article><div id='comments'>{LONG * 30}</div>") == LONG


def test_class_names_count_on_every_tag():
    page = (f"<article><p class=advert>{LONG}<p>{LONG}<p class='cookie-notice'>{LONG}</p><ul><li>One<li class=comment><p>{LONG}</p>"
            f"<li>Two</ul><table><tr class=promo><td>{LONG}<td>{LONG}<tr><td>Cell<td class=ad>{LONG}</table>{LONG}</article>")
    assert main_text(page) == f"{LONG}\nOne\nTwo\nCell\n{LONG}"


def test_links_inside_an_article_stay():
    page = f"<article><h1><a href=1>Title</a></h1><p>See <a href=2>all of the notes</a>.</p><ul><li><a href=3>Note</a></ul>{LONG}</article>"
    assert main_text(page) == f"Title\nSee all of the notes.\nNote\n{LONG}"


def test_unclosed_buttons_end_with_their_parent():
    page = f"<article><div><button>Copy</div><p>{LONG} <button><div>x</div></button>And more.</p><p><select><option>1</p>{LONG}</article>"
    assert main_text(page) == f"{LONG} And more.\n{LONG}"


def test_other_languages_are_judged_by_length_and_links():
    menu = "<div>" + "".join(f"<a href={i}>Раздел номер {i}</a> " for i in range(9)) + "</div>"
    russian = "Это рассказ о доме, который построили у моря, и обо всех людях, которые жили в нём с тех пор."
    chinese = "这是一个关于海边房子的故事,也讲述了从那时起住在里面的所有人的故事。"
    for text in (russian, chinese):
        assert main_text(f"{menu}<h1>Дом</h1><p>{text}</p><p>{text}</p>{menu}<div>2024</div>") == f"Дом\n{text}\n{text}"


def test_odd_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<", "x"), (4, f"<article><p>{LONG * 2000}&am", "x"), (None, "<p></p>", None)]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    assert sorted(len(r.text) for r in extract_text(pages).collect())[:4] == [0, 0, 0, 0]
    assert extract_text(pages.limit(0)).count() == 0
