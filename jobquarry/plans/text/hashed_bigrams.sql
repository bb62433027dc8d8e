-- One row per bigram of a posting, with Spark's hash of it: 32-bit MurmurHash3 with seed 42,
-- in which each byte after the last whole block is mixed in as a block of its own.
WITH occurrences AS (
    SELECT title, company, city, state, unnest(bigrams) AS bigram FROM ${posting_bigrams}
),
bytes AS (
    SELECT DISTINCT bigram, list_transform(string_split(bigram, ''), lambda c: ascii(c)::UBIGINT) AS b
    FROM occurrences
),
blocks AS (
    SELECT bigram, list_transform(
        range(1, len(b) - 2, 4), lambda i: b[i] + b[i + 1] * 256 + b[i + 2] * 65536 + b[i + 3] * 16777216
    ) || b[len(b) // 4 * 4 + 1:] AS blocks
    FROM bytes
),
mixed AS (
    SELECT bigram, blocks
        .list_transform(lambda k: k * 3432918353 % 4294967296)
        .list_transform(lambda k: (k * 32768 % 4294967296 + k // 131072) * 461845907 % 4294967296)
        .list_reduce(
            lambda h, k: ((xor(h, k) * 8192 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296,
            42::UBIGINT
        ) AS h0
    FROM blocks
),
finished AS (
    SELECT bigram,
           xor(h0, length(bigram)::UBIGINT) AS h1,
           xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2,
           xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3,
           xor(h3, h3 >> 16)::BIGINT AS h4
    FROM mixed
)
SELECT occurrences.*, CASE WHEN h4 >= 2147483648 THEN h4 - 4294967296 ELSE h4 END AS hash
FROM occurrences JOIN finished USING (bigram)
