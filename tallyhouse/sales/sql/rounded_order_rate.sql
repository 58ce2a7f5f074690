-- article_volume / total_volume to four places, halves away from zero, in integer arithmetic.
((sign(article_volume) * sign(total_volume)
  * ((20000 * abs(article_volume::HUGEINT) + abs(total_volume)) // nullif(2 * abs(total_volume), 0))
 )::DECIMAL(30, 0) * 0.0001)::DECIMAL(38, 4)
