"""Licence phrases against plain search, and template regions, on made-up notices."""

import re

import pytest

from cohortlab.llm import jobs, licenses

MIT = """Copyright 2020 A. Person. Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
TEXTS = [None, "", "!!", "The MIT  License; mit-license MIT\nLICENSE", "mit licenses, emit license", "Apache License apache apache license",
         "Licensed under the Apache License, Version 2.0.", "GNU General Public License as published by the Free Software Foundation, either version 3",
         "General Public License, general public", MIT, MIT.replace("free of charge", "for a charge"), "ümit license mit License", "CC BY-NC-SA 4.0",
         "word " * 50000 + "MIT License", "MIT License"]


def test_places(spark):
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(TEXTS)], "doc_id long, text string, places string")
    found = {r.doc_id: r for r in jobs.license_digests(docs).collect()}
    for k, text in enumerate(TEXTS):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(j, label) for phrase, label in licenses.PHRASES.items() for j in range(len(words))
                  if words[j: j + len(phrase.split())] == phrase.split()]
        starts = [j for j, _ in places] or [None]
        assert found[k][1:6] == (len(words), len(places), min(starts), max(starts), ",".join(sorted({p[1] for p in places})))
        assert set(found[k].base_labels.split(",")) <= {*found[k].labels.split(","), ""} and 0 <= found[k].score <= 1
    labels = [found[k].labels for k in range(len(TEXTS))]
    assert labels[6] == "apache,apache-2.0" and labels[7] == "gpl,gpl-3.0" and labels[9] == "mit" and labels[10] == "" and labels[12] == "cc-by-nc"
    assert jobs.license_digests(docs.limit(0)).count() == 0


def test_altered_licences(spark):
    """Licences with other conditions, made up but for the first, have no label of the one they started from."""
    two_clauses = BSD[:BSD.index("3. Neither")] + BSD[BSD.index("THIS SOFTWARE IS"):]
    whole = {MIT: "mit", ISC: "isc", BSD: "bsd", two_clauses: "bsd", "Licensed under the Apache License 2.0": "apache,apache-2.0"}
    altered = {MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil. THE SOFTWARE IS", 1): "",
               MIT[:MIT.index("The above")]: "", ISC.replace("THE SOFTWARE IS", "Military use is forbidden. THE SOFTWARE IS"): "",
               BSD.replace("THIS SOFTWARE IS", "4. Copies must not be sold. THIS SOFTWARE IS"): "",
               "Licensed under the Apache License, Version 1.1": "apache", "Licensed under the Apache License": "apache"}
    texts = [*whole.items(), *altered.items()]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in jobs.license_digests(docs).collect()} == {k: label for k, (_, label) in enumerate(texts)}


def test_regions():
    own = licenses.Automaton.compile("x", "one <<beginOptional>>two <<beginOptional>>three<<endOptional>><<endOptional>> <<var;words=1-2>> end")
    match = lambda text: own.match(iter(text.split()))[0]
    assert [match(t) for t in ("one a end", "one two a end", "one two three a b end", "one end", "one a b c end", "one two end")] == [3, 4, 6, 0, 0, 3]
    with pytest.raises(ValueError):
        licenses.Automaton.compile("x", "<<var;words=0-1>> end").first_words()
