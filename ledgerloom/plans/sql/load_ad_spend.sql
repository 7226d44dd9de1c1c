WITH sheet AS (
    SELECT tenant, CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS spend_date, meta_ads, search_ads, video_net, influencer,
           affiliate, store_ads, native_net, rewarded_net, ctv_net, podcast
    FROM ad_spend_sheet
)
SELECT tenant, spend_date, source, lower(source) AS identifier, cost
FROM (UNPIVOT (SELECT * FROM sheet WHERE spend_date IS NOT NULL)
      ON meta_ads, search_ads, video_net, influencer, affiliate, store_ads, native_net, rewarded_net, ctv_net, podcast
      INTO NAME source VALUE cost)
WHERE cost IS NOT NULL
