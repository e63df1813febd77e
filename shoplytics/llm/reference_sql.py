"""DuckDB SQL that states what some of the text operators return, by the plainest way."""

#: Phrases of two to four words, the best 2,000 of each language, by counting all phrases.
BEST_PHRASES = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
),
words AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
grams AS (
  SELECT lang, size, w[i:i + size - 1] AS phrase, count(*) AS f
  FROM (SELECT lang, w, size, unnest(range(1, len(w) - size + 2)) AS i
        FROM words, (SELECT unnest([1, 2, 3, 4]) AS size) WHERE len(w) >= size)
  GROUP BY ALL
),
candidates AS MATERIALIZED (SELECT * FROM grams WHERE f >= 30),
cuts AS (
  SELECT c.lang, c.size, c.phrase, c.f AS a, l.f AS l, r.f AS r, l.size AS k,
    (2000000::HUGEINT * c.f) // (l.f + r.f) AS score
  FROM candidates c
  JOIN candidates l ON l.lang = c.lang AND l.size < c.size AND l.phrase = c.phrase[1:l.size]
  JOIN candidates r ON r.lang = c.lang AND r.size = c.size - l.size AND r.phrase = c.phrase[l.size + 1:]
  WHERE c.size > 1
),
scored AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
),
inside AS (
  SELECT DISTINCT lang, phrase[i:i + size - 1] AS phrase, a AS longer
  FROM (SELECT lang, phrase, a, size AS whole, unnest([2, 3]) AS size FROM scored), unnest([1, 2, 3]) AS t(i)
  WHERE size < whole AND i + size - 1 <= whole
),
kept AS (
  SELECT s.* FROM scored s LEFT JOIN (SELECT lang, phrase, max(longer) AS longer FROM inside GROUP BY ALL) i USING (lang, phrase)
  WHERE i.longer IS NULL OR 100 * i.longer < 80 * s.a
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM grams WHERE size = 1 GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(phrase, ' ')) AS rank,
  array_to_string(phrase, ' ') AS phrase, a, l, r, n, score::BIGINT AS score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
