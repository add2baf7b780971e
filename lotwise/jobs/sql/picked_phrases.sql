-- The hand-picked seller signals, in the order in which they are listed.
FROM (
    VALUES (1, 'para remodelar', 12), (2, 'remodelar', 9), (3, 'precio negociable', 8),
           (4, 'negociable', 5), (5, 'venta urgente', 10), (6, 'oportunidad', 6),
           (7, 'remate', 4), (8, 'sucesion', 3)
) AS picked (place, phrase, weight)
