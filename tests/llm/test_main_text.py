import itertools

import pytest

from quarry.llm import main_text as M

ARTICLE = "<h1>The  title</h1><p>First\n&amp; <b>second</b> sentence.<br>Third.<p>Another paragraph &lt;here&gt;, with a <a href=x>link</a>."
TEXT = "The title\nFirst & second sentence. Third.\nAnother paragraph <here>, with a link."
BEFORE = ["<nav><ul><li><a href=a>Home</a></li></ul></nav>", "<div class='menu'><a href=a>Home</a></div>", "<header>Site name</header>",
          "<div class='cookie-notice'><p>We use cookies. Accept them.</p></div>", "<form><label>Find</label><input></form>", ""]
AROUND = ["<article>{}</article>", "<main>{}</main>", "<div class='post'>{}</div>", "<div>{}</div>"]
AFTER = ["<footer>&copy; Site.</footer>", "<aside><p>Read more of this. It is good.</p></aside>",
         "<section class='comments'><p>I liked reading this. Thanks.</p></section>", "<div class='ad'>Buy this now. Cheap.</div>", ""]


@pytest.fixture(scope="module")
def pages():
    """Invented pages: one article in many layouts."""
    layouts = list(itertools.product(BEFORE, AROUND, AFTER))
    return [f"<html><head><title>t</title><script>a('</p>')</script></head><body>{b}{around.format(ARTICLE)}{a}</body></html>" for b, around, a in layouts]


def test_unseen_layouts(spark, pages):
    labelled = spark.createDataFrame([(h, TEXT) for h in pages[::2]], "html string, text string")
    table = spark.createDataFrame(list(enumerate(pages[1::2])), "page_id long, html string")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "</p></div><script>never closed")], table.schema)
    found = {r.page_id: r.text for r in M.extract_main_text(table.union(odd), M.fit_content_model(labelled)).collect()}
    assert [found.pop(i) for i in (-1, -2, -3)] == ["", "", ""]
    assert sum(text == TEXT for text in found.values()) >= 0.95 * len(found)
    assert M.extract_main_text(table.limit(0), M.fit_content_model(labelled)).count() == 0


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><meta charset=utf-8><style>p {}</style><body><p>First<p>Second</body></html>",
    "<head><script>a()</script><noscript><p>no</p></noscript><p>First</p><p>Second</p>",
    "<head><title>t</title> First<p>Second",
    "<title>t</title><p>First<p>Second",
])
def test_head_without_end_tag(page):
    assert [text for _, text in M._Page(page).runs] == ["First", "Second"]


def test_formulas_are_text():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x = 1</annotation></semantics></math>"
    assert [text for _, text in M._Page(f"<article><p>If {formula}, stop.</p></article>").runs] == ["If x=1, stop."]


def test_beliefs_match_enumeration(pages):
    forest = M._Forest([M._Page("<div><p>a</p><ul><li>b<li>c</ul></div>"), M._Page("x")])
    rng = M.np.random.default_rng(1)
    weights, edges = rng.normal(size=forest.features.shape[1]), rng.normal(size=(2, 2))
    local, n = forest.features @ weights, len(forest.parents)
    total, content = 0, M.np.zeros(n)
    for states in itertools.product((0, 1), repeat=n):
        joint = sum(edges[states[p], s] for p, s in zip(forest.parents, states) if p >= 0) + local @ states
        total += M.np.exp(joint)
        content += M.np.exp(joint) * M.np.array(states)
    assert M.np.allclose(forest.beliefs(weights, edges)[0], content / total)


def test_very_long_and_repeated_pages(spark, pages):
    labelled = spark.createDataFrame([(h, TEXT) for h in pages], "html string, text string")
    lines = [f"Paragraph {i} of a long article, which goes on." for i in range(20_000)]
    page = "<html><body><nav><a href=a>Home</a></nav><article>" + "".join(f"<p>{line}</p>" for line in lines) + "</article></body></html>"
    table = spark.createDataFrame([(1, page), (1, page)], "page_id long, html string")
    found = M.extract_main_text(table, M.fit_content_model(labelled)).collect()
    assert [r.text for r in found] == ["\n".join(lines)] * 2
