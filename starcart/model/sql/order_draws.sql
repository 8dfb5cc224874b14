-- Each stored or landed order's draw from [0, 1) for its made-up date and for the sample.
-- The draw is XXH64 of the seeds and the id in turn, each 64-bit product taken in 128 bits.
-- uses: explode_landed_carts
WITH RECURSIVE orders AS (
    SELECT id FROM raw_carts UNION SELECT pedido_id FROM explode_landed_carts
),
-- The five primes of XXH64, and 2^64.
constants AS (
    SELECT 11400714785074694791::UHUGEINT AS p1, 14029467366897019727::UHUGEINT AS p2,
           1609587929392839161::UHUGEINT AS p3, 9650029242287828579::UHUGEINT AS p4,
           2870177450012600261::UHUGEINT AS p5, 18446744073709551616::UHUGEINT AS m
),
hashes(pedido_id, purpose, inputs, digest) AS (
    SELECT id, purpose, [x FOR x IN list_append(seeds, id) IF x IS NOT NULL], 42::UHUGEINT
    FROM orders, (VALUES ('date', [42]), ('sample', [42, 1])) purposes(purpose, seeds)
    UNION ALL
    SELECT pedido_id, purpose, inputs[2:], xor(e, e >> 32)
    FROM (
        SELECT *, (inputs[1] + m::HUGEINT)::UHUGEINT % m * p2 % m AS a,
               xor((digest + p5 + 8) % m, ((a << 31) % m + (a >> 33)) * p1 % m) AS b,
               (((b << 27) % m + (b >> 37)) * p1 + p4) % m AS c,
               xor(c, c >> 33) * p2 % m AS d,
               xor(d, d >> 29) * p3 % m AS e
        FROM hashes, constants WHERE len(inputs) > 0
    )
)
SELECT pedido_id, purpose, (digest >> 32)::BIGINT / 4294967296 AS draw
FROM hashes WHERE len(inputs) = 0
