SELECT run_id, done + 1 AS step,
       learning_rate * if(done < warmup_steps, done / warmup_steps,
                          pow(cos(pi() / 2 * (done - warmup_steps) / (total_steps - warmup_steps)), 2))
           AS learning_rate,
       done < warmup_steps AS is_warmup, step % 5 = 0 AS is_checkpoint
FROM ${planned_runs}, range(total_steps) AS steps(done)
