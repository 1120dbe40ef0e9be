WITH timed AS (
    SELECT *, min(opened_at) OVER (PARTITION BY reader, book) AS started_at FROM reads WHERE opened_at IS NOT NULL
),
starts AS (
    SELECT reader, book, started_at, count(DISTINCT nullif(chapter, '')) AS n_chapters
    FROM timed
    GROUP BY reader, book, started_at
    HAVING bool_or(opened_at = started_at AND origin = 'related')
),
traced AS (
    SELECT starts.*, first(earlier.book ORDER BY earlier.opened_at DESC, earlier.book) AS source_book
    FROM starts LEFT JOIN timed earlier ON earlier.reader = starts.reader AND earlier.opened_at < starts.started_at
    GROUP BY ALL
),
places AS (
    SELECT book AS source_book, other AS book, row_number() OVER (PARTITION BY links.book ORDER BY weight DESC, other) AS pos
    FROM links
)
SELECT reader, book, started_at, source_book, pos, n_chapters FROM traced LEFT JOIN places USING (source_book, book)
