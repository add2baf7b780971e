-- The hand-picked seller signals, and after them the phrases found to mark discounts.
-- uses: picked_phrases mine_discount_phrases
FROM picked_phrases
UNION ALL
SELECT 9, phrase, least(ceil((round(lift, 6) - 1) * 4), 12)
FROM mine_discount_phrases ANTI JOIN picked_phrases USING (phrase)
WHERE round(lift, 6) >= 1.5 AND n_discounted >= 5
