-- The enclosing query's table_cnt over its previous_cnt in ten-thousandths, with halves away from zero.
SELECT CASE WHEN previous_cnt = 0 THEN 0
            ELSE sign(table_cnt) * sign(previous_cnt)
                 * ((abs(table_cnt::HUGEINT) * 100000 // abs(previous_cnt::HUGEINT) + 5) // 10) END
