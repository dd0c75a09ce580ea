-- The stream ends at the batch result.
-- uses: media_days
SELECT * FROM media_days
