-- Each sportsbook response with the offer groups of its main game lines.
-- uses: responses
SELECT payload_id, fetched_at, items -> '$[*]' AS events,
       doc.json_extract('$.eventGroup.offerCategories[*]')
          .list_filter(lambda c: (c ->> 'name') = 'Game Lines').list_first()
          .json_extract('$.offerSubcategoryDescriptors[*]')
          .list_filter(lambda d: (d ->> 'subcategoryId') = '4511').list_first()
          .json_extract('$.offerSubcategory.offers[*]') AS offer_groups
FROM responses
WHERE source_table = 'book_payloads'
