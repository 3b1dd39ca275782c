-- Name keys held by two or more registry ids.
SELECT lower(regexp_replace(translate(model_name, 'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ０１２３４５６７８９　', 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 '), '^\s+|\s+$', '', 'g')) AS name_key, count(*) AS n_models, list(model_id ORDER BY model_id) AS model_ids
FROM models WHERE model_name IS NOT NULL
GROUP BY name_key HAVING count(*) >= 2
