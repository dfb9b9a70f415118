-- The ten documents that score highest for each benchmark item (DuckDB).
with doc_terms as (
    select doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) as term
    from documents
), item_terms as (
    select item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) as term
    from benchmark
), sizes as (
    select doc_id, count(*) as n from doc_terms group by doc_id
), totals as (
    select count(*) as n_docs, sum(n)::bigint as n_terms from sizes
), postings as (
    select doc_id, term, count(*) as tf from doc_terms where term in (select term from item_terms) group by doc_id, term
), weights as (
    select term, floor(1000 * ln((2 * n_docs + 2)::double / (2 * count(*) + 1)))::bigint as w
    from postings, totals group by term, n_docs
), impacts as (
    select doc_id, term, (1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * n_docs) // n_terms)) as impact
    from postings join sizes using (doc_id), totals
), scores as (
    select item_id, doc_id, sum(w * impact)::bigint as score
    from item_terms join weights using (term) join impacts using (term)
    group by item_id, doc_id
), ordered as (
    select *, row_number() over (partition by item_id order by score desc, doc_id) as rank from scores where score > 0
)
select item_id, rank::integer as rank, doc_id, score from ordered where rank <= 10
