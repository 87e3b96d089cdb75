-- Each page's first table as a list of rows, each a list of cell texts.
WITH tables AS (
    SELECT *, nullif(regexp_extract(
        regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b.*?(</table>|$)'), '')
            AS markup
    FROM constituent_pages
), pieces AS (
    SELECT *, [
        [
            regexp_extract_all(regexp_replace(cell, '<("[^"]*"|[^">])*>', '', 'g'),
                '&#?\w+;|&|[^&]+')
            FOR cell IN regexp_extract_all(line, '(?is)<t[dh]\b.*?</t[dh]>')
        ]
        FOR line IN regexp_extract_all(markup, '(?is)<tr\b.*?</tr>')
    ] AS lines
    FROM tables
), decoded AS (
    SELECT *, [
        [
            array_to_string([
                CASE
                    WHEN piece LIKE '&#%;' THEN chr(piece[3:-2]::INT)
                    ELSE coalesce(
                        MAP {'&amp;': '&', '&quot;': '"', '&lt;': '<', '&gt;': '>',
                            '&nbsp;': chr(160)}[piece],
                        piece)
                END
                FOR piece IN cell
            ], '')
            FOR cell IN line
        ]
        FOR line IN lines
    ] AS texts
    FROM pieces
)
SELECT page_id, list_id, fetched_at, status,
    [[$text(cell) FOR cell IN line] FOR line IN texts] AS grid
FROM decoded
