SELECT *,
       CASE WHEN regexp_full_match(transactiondate,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN make_timestamp(epoch_us(TRY_CAST(
                regexp_replace(transactiondate, '([ T][\d:.]+)$', '\1Z') AS TIMESTAMPTZ)))
       END AS instant
FROM checkouts
