SELECT href, count(*) AS cards, (SELECT count(href) FROM raw_cards) AS total
FROM raw_cards WHERE href IS NOT NULL GROUP BY href
HAVING count(*) * 1000 >= (SELECT count(href) FROM raw_cards)
