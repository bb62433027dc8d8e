-- An expression: the value named encoded with its numeric and everyday named entities decoded.
array_to_string(list_transform(regexp_extract_all(encoded, '&#?\w+;|[^&]+|&'), lambda part: CASE
    WHEN regexp_full_match(part, '&#\d+;') THEN chr(part[3:-2]::INT)
    WHEN regexp_full_match(part, '(?i)&#x[0-9a-f]+;') THEN chr(('0x' || part[4:-2])::INT)
    ELSE coalesce(MAP {
        '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''', '&nbsp;': chr(160),
        '&copy;': '©', '&eacute;': 'é', '&ndash;': '–', '&mdash;': '—', '&rsquo;': '’'
    }[part], part)
END), '')
