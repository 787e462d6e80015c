"""Handwritten HTML pages that mimic several types of websites. All content is synthetic.

A pilcrow marks each main-content block and is stripped before the page is parsed.
"""

NEWS_PAGE = """<body class="single"><div id="tmx-92">We and our partners store identifiers on your device
to measure audiences and tailor offers. You can change your choice at any time. <a
href=/>Settings</a> </div><div class="kopf"><a href=/><h1>The Harbour Post</h1></a><ul><li><a
href=/>Local</a> <li><a href=/>Sport</a><li><a href=/>Weather</a></ul></div><div class="layout
has-sidebar"><div class="col-8"><article class="post category-social
comments-open"><header><h1>¶Ferry returns after a winter in dry dock</h1><p class="dek">¶The
island's only car ferry sails again on Monday, with a new ramp and a quieter
engine.</p></header><div class="rich"><p>¶After four months of repairs the ferry was lowered into
the water on Friday morning, watched by a small crowd of islanders.</p><p>¶The yard replaced the bow
ramp and forty square metres of plating. The work cost a little less than planned.</p> <div
class="reklame">Sofas at half price, this weekend only.</div><h2>¶A busier timetable</h2><p>¶From
May there will be six crossings a day, according to the <a href=/>harbour
office</a>.</p><figure><img src=x><figcaption>¶The ferry leaves the
yard.</figcaption></figure><p>¶Fares stay as they are until the autumn.</p></div></article><div
id="reacties"><h3>3 reactions</h3><div class="r"><b>Ola</b><p>About time. The replacement boat could
not take a single lorry, and the shop ran out of flour twice.</p></div> <div
class="r"><b>Kim</b><p>Will the late crossing run on Sundays as well?</p></div><div class="r"><b>Ren
</b><p>Well done to everybody at the yard.</p></div></div></div><div class="col-4"><h3>Most
read</h3><ol> <li><a href=/>Storm closes bridge</a><li><a href=/>School wins
prize</a></ol></div></div> <div class="fuss">&copy; The Harbour Post. All rights reserved.</div>"""

BLOG_PAGE = """<div id="page" class="site"><header id="masthead"><p class="site-title"><a
href=/>Crumbs</a> </p><p class="site-description">Notes from a small kitchen</p><nav><ul><li><a
href=/>Home</a><li><a href=/>About</a></ul></nav></header><div
class="content-sidebar-wrap"><main><article class="post-17 hentry tag-newsletter"><header
class="entry-header"><h1 class="entry-title">¶A loaf for slow mornings</h1> <div
class="entry-meta">Posted on <a href=/>3 March</a> by <a href=/>Sam</a></div></header><div
class="entry-content"><p>¶This bread rises overnight in the fridge, so all that is left to do in the
morning is to heat the oven.</p><h2 class="wp-block-heading">¶Ingredients</h2><ul
class="wp-block-list"> <li>¶500 g strong flour<li>¶350 g water<li>¶A pinch of yeast</ul><p>¶Mix
everything, cover the bowl and forget about it for twelve hours.</p><blockquote
class="wp-block-quote"><p>¶Time does the kneading.</p> </blockquote><div class="sharedaddy"><h3>Pass
it on:</h3><ul><li><a href=/>Mail</a><li><a href=/>Print </a></ul></div></div><footer
class="entry-footer">Filed under <a href=/>Bread</a></footer></article><div id="comments"><h2>Two
thoughts on this</h2><ol><li><article><footer>Alex says:</footer><div class="comment-content"><p>I
have baked this every weekend since you posted it, and it has never failed. With a handful of rye it
keeps even longer, though it needs a little more water, and in summer I halve the yeast, because my
fridge is not very cold and the dough tends to climb out of its bowl.</p></div>
</article><li><article><footer>Jo says:</footer><div class="comment-content"><p>Does it work with
spelt? </p></div></article></ol><form><p>Your address will not be
published.</p></form></div></main><aside> <section><h2>About me</h2><p>I bake, I burn things, and I
write down which was which.</p></section> </aside></div><footer>Proudly home made</footer></div>"""

MANUAL_PAGE = """<div class="related"><ul><li><a href=/>index</a><li><a href=/>next</a></ul></div><div
class="document"><div class="documentwrapper"><div class="body" role="main"><section
id="queues"><h1> ¶Working with queues</h1><p>¶A queue hands each message to exactly one
worker.</p><section id="creating"> <h2>¶Creating a queue</h2><p>¶Queues are created on first use,
with the settings of their namespace.</p> <div class="highlight-python"><div
class="highlight"><pre>¶queue = open_queue("mail")</pre></div></div> <p>¶Names may have up to eighty
characters.</p></section><section id="limits"><h2>¶Limits</h2><p>¶These limits apply to every queue,
and cannot be raised.</p><table><tr><th>¶Setting<th>¶Limit<tr><td>¶Message size<td>¶64
kB</table></section></section></div></div><div class="sphinxsidebar"><h3>Contents</h3><ul><li> <a
href=/>Creating a queue</a><li><a href=/>Limits</a></ul></div></div><div class="footer">&copy; The
authors. Last updated in June.</div>"""

TABLE_LAYOUT_PAGE = """<body><center><font size=5>The Model Railway Pages</font></center><table><tr><td
width=150> <a href=/>Home</a><br><a href=/>Layouts</a><br><a href=/>Guest
book</a></td><td><h2>¶Weathering wagons </h2><p>¶Fresh from the box, a wagon looks like a toy. Ten
minutes with chalk and a soft brush will put twenty years on it.<p>¶Begin with the underframe, where
rust and brake dust gather, and work upwards with lighter colours.<p>¶Seal it all with matt
varnish.</td></tr></table><hr><center>You are visitor 10432. <a href=/>Write to the
webmaster</a></center>"""

PORTAL_PAGE = """<body><form id="aspnetForm" method=post><div id="ctl00_top"><a href=/>Residents</a> | <a
href=/>Business</a> | <a href=/>Council</a></div><div id="ctl00_ph1"><h1>¶Garden waste
collections</h1> <p>¶Garden waste is collected every other week from March to November.</p><p>¶Put
your brown bin out by seven in the morning, with the lid closed. We cannot take soil, stones or
treated wood.</p><ul><li>¶Grass and leaves<li>¶Twigs and small branches</ul></div><div
id="ctl00_fb"><p>Was this page useful? Tell us how we could make it better.</p><input
type=submit></div><div id="ctl00_btm">&copy; District Council</div> </form>"""

MAGAZINE_PAGE = """<div id="root"><div class="css-1x9a"><a href=/>Outward</a><a href=/>Sign
in</a></div><div class="css-77qd"><div class="css-0pl"><h1 class="css-h3k">¶Walking the salt
road</h1></div><div class="css-m2w"><div class="css-b8e"><p class="css-t">¶For six hundred years
mules carried salt over this pass, and their hooves have worn a groove into the rock.</p></div><div
class="css-b8e"><p class="css-t"> ¶We set out before dawn with two days of food and a map that
turned out to be older than the reservoir. </p></div><div class="css-zz4"><p>Get our best stories
every Friday. <a href=/>Join now</a></p></div><div class="css-b8e"><p class="css-t">¶By noon the
path had vanished under scree, and we followed the cairns. </p></div></div></div><div
class="css-4fr"><h2>More to read</h2><div><a href=/>Ten huts worth the climb</a> </div><div><a
href=/>How to dry your boots</a></div></div><div class="css-k1c"><p>This site uses cookies. By
staying here you agree to that.</p></div></div>"""

SHORT_PAGE = """<nav><a href=/>Start</a> <a href=/>Archiv</a></nav><p>Diese Seite verwendet Cookies, um
Ihnen das beste Erlebnis zu bieten. Mit der weiteren Nutzung stimmen Sie dem
zu.</p><article><h1>¶Brücke gesperrt</h1><p>¶Die alte Brücke bleibt bis Freitag gesperrt.</p><div
class="leserpost"><h3>Meinungen</h3> <div><p>Schon wieder? Das ist das dritte Mal in diesem
Jahr.</p></div><div><p>Die Umleitung ist gut
ausgeschildert.</p></div></div></article><footer>Impressum</footer>"""

PAGES = [
    NEWS_PAGE,
    BLOG_PAGE,
    MANUAL_PAGE,
    TABLE_LAYOUT_PAGE,
    PORTAL_PAGE,
    MAGAZINE_PAGE,
    SHORT_PAGE,
]
