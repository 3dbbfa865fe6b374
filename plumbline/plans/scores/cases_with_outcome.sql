SELECT * FROM scored_cases WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
