SELECT page_id, kind, archive_key, strlen(html) AS n_bytes, sha256(html) AS sha256 FROM ${filed_pages}
