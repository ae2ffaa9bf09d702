-- Chunk rows and documents per ingestion day and overall; what the sketches estimate.
-- uses: described_chunks
SELECT ingested_at::DATE AS ingest_day, count(*) AS chunk_rows, count(DISTINCT file_id) AS docs
FROM described_chunks
GROUP BY ROLLUP (ingest_day)
